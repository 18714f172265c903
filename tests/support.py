"""Helpers for building small inputs and comparing results."""

import csv
import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, spark_partition_id

from fairweather.schemas import DATASET_SCHEMAS, RECORD_FIELDS
from fairweather.sources.paths import Folder

# Disable broadcast joins and partition coalescing so that small inputs get the same query plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples, or dicts that may omit columns. ``schema`` is a DDL string or dataset name."""
    fields = (
        field.split() for field in DATASET_SCHEMAS.get(schema, schema).split(", ")
    )
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from the same inputs as ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), DATASET_SCHEMAS.get(schema, schema)
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], schema: str, rows: Iterable
) -> list:
    """Apply a column function to each row of arguments and return the results in order."""
    input_df = create_df(
        spark, schema, (row if isinstance(row, tuple) else (row,) for row in rows)
    )
    return [
        row[0]
        for row in input_df.select(function(*map(col, input_df.columns))).collect()
    ]


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when its rows are evaluated."""
    return rows.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "planned failure").isNull()
    )


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing the library's exception handlers and their cleanup."""


@contextmanager
def stop_at_rename(
    number: int, failure: type[BaseException] = SimulatedCrash, lasting: bool = False
) -> Iterator[None]:
    """Allow ``number`` renames and fail the next. If ``lasting``, also fail all later ones, including rollbacks."""
    original_rename = Folder.rename
    call_counter = count()

    def rename_or_fail(folder: Folder, source: str, target: str) -> None:
        if (call_index := next(call_counter)) == number or (
            lasting and call_index > number
        ):
            raise failure("planned failure")
        original_rename(folder, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_fail)
        yield


def corrupt_files(paths: Iterable[Path]) -> None:
    """Corrupt files so that a test can verify they are never read. Fails if ``paths`` is empty."""
    assert [path.write_text("made unreadable for this test") for path in paths]


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Read every file under a directory recursively and return the contents by path."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def count_parquet_rows(folder: Path) -> int:
    """Count the rows of all Parquet part files under a directory, recursively."""
    return sum(
        pq.read_metadata(part).num_rows for part in folder.rglob("part-*.parquet")
    )


def read_part_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in a directory."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_json_lines(folder: Path | str) -> list:
    """Parse all part files in a directory as JSON Lines."""
    return [json.loads(line) for line in read_part_lines(folder)]


def parse_snapshot_record(record: Mapping) -> tuple:
    """Parse a snapshot record into a tuple of values in plain Python."""

    def to_finite_float(value: object) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except (TypeError, ValueError):
            return None

    string_fields = ("ville", "pays", "date", "heure", "description")
    return tuple(
        (
            record.get(field)
            if field in string_fields
            else to_finite_float(record.get(field))
        )
        for field in RECORD_FIELDS
    )


def parse_csv_records(files: Iterable[Mapping]) -> list[tuple]:
    """Parse the CSV snapshots in ``files`` in plain Python, treating empty fields as null."""
    return [
        (file["file_id"], file["data_type"], file["snapshot_date"])
        + parse_snapshot_record(
            {field: value or None for field, value in record.items()}
        )
        for file in files
        if file["file_format"] == "csv"
        for record in csv.DictReader(io.StringIO(file["file_text"]))
    ]


def require_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the datasets in ``folder`` loaded as tables."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 6) + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or repr(
            left
        ) == repr(right)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    expected = connection.sql(sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual, expected.fetchall())
