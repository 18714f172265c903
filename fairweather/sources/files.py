"""Readers and writers for CSV and JSON files exchanged with external tools.

All writers go through ``staging``, so a failed write leaves the existing files intact.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    from_csv,
    lit,
    lower,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fairweather.functions.dates import date_to_millis
from fairweather.functions.documents import csv_fields, with_pushdown_barrier
from fairweather.schemas import PUBLISHED_FIELDS
from fairweather.session import (
    cached,
    run_concurrently,
    frees_scratch,
    new_scratch_table_path,
)
from fairweather.sources.paths import exists, list_nonempty_part_files, writing
from fairweather.sources.splitting import LargeFiles, get_max_split_bytes
from fairweather.sources.staging import publication, replacing

# Use standard quote escaping and preserve surrounding whitespace and microseconds. Spark's defaults do none of these.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An unquoted empty field is always null. Setting nullValue to a Unicode noncharacter keeps "" as an empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": chr(0xFFFF),
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}
# Overwrite only the partitions being written. The lowercase value fails on a JVM with a Turkish locale.
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "DYNAMIC"}


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_back_csv(rows: DataFrame, path: str) -> DataFrame:
    """Read the output of ``write_csv`` at ``path`` using the schema of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).options(**CSV_READ_OPTIONS).csv(path)
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 CSV part files, each with a header, and read the result back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.options(**CSV_WRITE_OPTIONS).csv(staging_path)
    return read_back_csv(rows, path)


def deliver(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>.csv`` in one all-or-nothing commit, and read the results back."""
    spark = next(iter(tables.values())).sparkSession
    with publication(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(write_csv, df, f"{staging_dir}/{name}.csv")
                for name, df in tables.items()
            ),
        )
    return {
        name: read_back_csv(df, f"{folder}/{name}.csv") for name, df in tables.items()
    }


def _read_csv_in_splits(
    files: LargeFiles, file_schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read large CSV files in splits, validating each header against ``file_schema``."""

    def matches_schema(header: Column) -> Column:
        # Spark names unnamed columns by position.
        names = transform(
            csv_fields(lower(header)),
            lambda name, i: coalesce(name, format_string("_c%d", i)),
        )
        return names == lit([name.lower() for name in file_schema.names])

    header_error = raise_error(
        concat(lit("CSV header does not conform to the others: "), "path")
    )
    positional_schema = ", ".join(
        f"_{i} {field.dataType.simpleString()}" for i, field in enumerate(file_schema)
    )
    record = from_csv(
        when(col("header"), col("text")).otherwise(header_error),
        positional_schema,
        options,
    )
    return (
        files.unordered_csv_records(matches_schema)
        .select(with_pushdown_barrier(record).alias("record"))
        .select("record.*")
    )


def _read_large_csv(
    files: LargeFiles, file_schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read large CSV files, using Spark's much cheaper native splitting for those without multiline records."""
    # Spark's built-in header validation rejects unnamed columns.
    if any(name == f"_c{i}" for i, name in enumerate(file_schema.names)):
        return _read_csv_in_splits(files, file_schema, options)
    multiline_files = files.multiline_csv()
    # With column pruning, malformed values in unselected columns would go undetected.
    reader = files.spark.read.schema(file_schema).options(
        **{**options, "multiLine": False, "columnPruning": False}
    )
    df = reader.csv(list(files.paths)).filter(
        files.include() & ~multiline_files.include()
    )
    return (
        df.union(_read_csv_in_splits(multiline_files, file_schema, options))
        if multiline_files.only
        else df
    )


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str,
    fields: Mapping[str, str] | None = None,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read the columns of ``schema`` that appear in the CSV header, matching by name rather than position.

    ``fields`` maps header names to column names. A missing or blank file fails immediately; type errors and
    headers that differ between files fail when the data is read. Large files are split across tasks.
    If ``multiline`` is set, they are first scanned for line breaks inside fields, and files that contain
    any require a shuffle.
    """
    paths = [path] if isinstance(path, str) else list(path)
    for input_path in paths:
        if not exists(spark, input_path):
            raise FileNotFoundError(f"No CSV input at {input_path}")
    reader = spark.read.options(
        **{**CSV_READ_OPTIONS, "multiLine": multiline, **options}
    )
    header = reader.csv(paths).columns
    target_schema = StructType.fromDDL(schema)
    names = [(fields or {}).get(field, field) for field in header]
    if not set(names) & set(target_schema.names):
        raise ValueError(
            f"{path} is empty or has none of the columns {target_schema.names}"
        )
    types = [
        target_schema[name].dataType if name in target_schema.names else StringType()
        for name in names
    ]
    file_schema = StructType(list(map(StructField, header, types)))
    df = reader.schema(file_schema).csv(paths)
    large_files = LargeFiles(spark, paths, above=get_max_split_bytes(spark))
    if (
        multiline
        and not spark.read.load(paths, "binaryFile")
        .filter(large_files.include())
        .isEmpty()
    ):
        df = df.filter(~large_files.include()).union(
            _read_large_csv(large_files, file_schema, CSV_READ_OPTIONS | options)
        )
    return df.toDF(*names).select(
        *(name for name in target_schema.names if name in names)
    )


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with UTF-8 JSON Lines, including null fields, and read the result back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.options(**JSON_WRITE_OPTIONS).json(staging_path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet files and read the result back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@frees_scratch
def write_keyed_json(rows: DataFrame, key: str, path: str) -> None:
    """Write a single JSON object to ``path`` that maps each row's unique ``key`` to its other columns, sorted by key.

    Executors serialize and sort the entries, one per line, and the part files are then streamed into a single
    file. The object is never held in memory, so it can have any number of keys.
    """
    spark = rows.sparkSession
    entry_json = to_json(
        create_map(key, struct(*rows.drop(key).columns)), JSON_WRITE_OPTIONS
    )
    entries_df = rows.orderBy(key).select(
        concat(lit(","), regexp_replace(entry_json, r"\A\{|\}\z", ""))
    )
    scratch_dir = new_scratch_table_path(spark)
    entries_df.write.option("maxRecordsPerFile", 0).text(scratch_dir)
    with replacing(spark, path) as staging_path, writing(spark, staging_path) as file:
        file.write("{")
        for i, part_file in enumerate(list_nonempty_part_files(spark, scratch_dir)):
            # Every entry has a leading comma, which must be skipped for the first one.
            file.copy(part_file, skip=1 if i == 0 else 0)
        file.write("}\n")


def rename_to_file_fields(rows: DataFrame) -> DataFrame:
    """Rename internal columns to the field names used in external files."""
    return rows.withColumnsRenamed(
        {column: field for field, column in PUBLISHED_FIELDS.items()}
    )


def _with_epoch_dates(rows: DataFrame) -> DataFrame:
    date_columns = [name for name, data_type in rows.dtypes if data_type == "date"]
    return rows.withColumns({name: date_to_millis(col(name)) for name in date_columns})


def write_csv_and_json(rows: DataFrame, stem: str) -> None:
    """Write both ``<stem>.csv`` and ``<stem>.json``, or neither. JSON dates are written as epoch milliseconds."""
    renamed_df = rename_to_file_fields(rows)
    with replacing(rows.sparkSession, stem) as staging_stem:
        run_concurrently(
            rows.sparkSession,
            lambda: write_csv(renamed_df, f"{staging_stem}.csv"),
            lambda: write_json(_with_epoch_dates(renamed_df), f"{staging_stem}.json"),
        )


def publish(rows: DataFrame, stem: str) -> bool:
    """Cache ``rows`` and write them with ``write_csv_and_json``.

    Empty input is skipped, so an empty run keeps the existing files. Return whether anything was written.
    """
    with cached(rows, fill=False):
        if has_rows := rows.count() > 0:
            write_csv_and_json(rows, stem)
    return has_rows


def read_published(spark: SparkSession, stem: str, schema: str) -> DataFrame:
    """Read the CSV output of ``publish``, matching columns by name. Raise if any column of ``schema`` is missing."""
    df = read_csv(spark, f"{stem}.csv", schema, PUBLISHED_FIELDS, multiline=True)
    missing_columns = [
        name for name in StructType.fromDDL(schema).names if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"{stem}.csv lacks the columns {missing_columns}")
    return df
