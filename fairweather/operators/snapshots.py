"""Parsing, auditing and retention of raw snapshot files, represented as one row per file.

Each file holds one day of data for one collector's few cities, so parsing is parallelized by file without a shuffle.

If a file is too large for a single column value, its row has no text, only ``n_bytes`` and, for valid JSON,
``n_records``. Its content is split into parts on additional rows. Each part is parsed like a small file and stores
its record offset in ``first_record``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from fairweather.functions.documents import (
    csv_fields,
    split_csv_records,
    parse_json_records,
)
from fairweather.operators.joins import lookup
from fairweather.operators.observations import parse_raw_records
from fairweather.schemas import RECORD_FIELDS

RETENTION_DAYS = 7

_RUN_KEY = ("collector_id", "data_type", "snapshot_date")
_FILE_COLUMNS = ("file_id", "first_record", "data_type", "snapshot_date")
_LARGE_FILE_COLUMNS = ("first_record", "n_records", "n_bytes")
# Read every field as a string, because numbers may be quoted or unquoted.
_JSON_RECORD_SCHEMA = (
    f"struct<{', '.join(f'{field}: string' for field in RECORD_FIELDS)}>"
)


def _add_missing_columns(files: DataFrame) -> DataFrame:
    missing_columns = (
        name for name in _LARGE_FILE_COLUMNS if name not in files.columns
    )
    return files.select(
        "*", *(lit(None).cast("bigint").alias(name) for name in missing_columns)
    )


def _exclude_file_parts(files: DataFrame) -> DataFrame:
    return _add_missing_columns(files).filter(col("first_record").isNull())


def _filter_by_format(files: DataFrame, file_format: str) -> DataFrame:
    return _add_missing_columns(files).filter(col("file_format") == file_format)


def _get_lineage_columns() -> list[Column | str]:
    index = coalesce("first_record", lit(0)) + col("record_index")
    return [
        "file_id",
        index.cast("int").alias("record_index"),
        "data_type",
        "snapshot_date",
    ]


def json_records(files: DataFrame) -> DataFrame:
    """Parse the JSON files into typed records with a ``record_index``. Malformed files produce no records."""
    exploded_records = posexplode(
        parse_json_records(col("file_text"), _JSON_RECORD_SCHEMA)
    )
    return parse_raw_records(
        _filter_by_format(files, "json")
        .select(*_FILE_COLUMNS, exploded_records.alias("record_index", "record"))
        .select(*_get_lineage_columns(), "record.*")
    )


def csv_records(files: DataFrame) -> DataFrame:
    """Parse the CSV files into typed records with a ``record_index``, using each file's own header.

    Spark's CSV reader maps the columns of all files by position, which would misalign files with different layouts.
    """
    field_positions = struct(
        *(
            array_position("header", field).cast("int").alias(field)
            for field in RECORD_FIELDS
        )
    )
    field_values = (
        get("fields", col("places")[field] - 1).alias(field) for field in RECORD_FIELDS
    )
    return parse_raw_records(
        _filter_by_format(files, "csv")
        .withColumn("lines", split_csv_records(col("file_text")))
        .withColumn("header", csv_fields(get("lines", 0)))
        .withColumn("places", field_positions)
        .select(
            *_FILE_COLUMNS,
            "places",
            posexplode(F.slice("lines", 2, size("lines"))).alias(
                "record_index", "line"
            ),
        )
        .withColumn("fields", csv_fields(col("line")))
        .select(*_get_lineage_columns(), *field_values)
    )


def _get_json_array_length() -> Column:
    """Return the number of elements in a JSON file, or null if it is malformed."""
    return array_size(parse_json_records(col("file_text"), "struct<date: string>"))


def audit_json_files(files: DataFrame) -> DataFrame:
    """Classify each JSON file as ``ok``, ``empty`` or ``malformed``, and flag whether its run also wrote a CSV file."""
    files = _exclude_file_parts(files)
    record_counts = _filter_by_format(files, "json").select(
        "file_id",
        *_RUN_KEY,
        coalesce("n_records", _get_json_array_length()).alias("size"),
    )
    csv_runs = (
        _filter_by_format(files, "csv")
        .select(*_RUN_KEY, lit(True).alias("twin"))
        .distinct()
    )
    file_state = (
        when(col("size") > 0, "ok")
        .when(col("size") == 0, "empty")
        .otherwise("malformed")
    )
    return lookup(record_counts, csv_runs, _RUN_KEY, "left").select(
        "file_id",
        *_RUN_KEY,
        file_state.alias("file_state"),
        coalesce("size", lit(0)).cast("bigint").alias("n_records"),
        col("twin").isNotNull().alias("has_csv"),
    )


def recover_records_from_csv(files: DataFrame) -> DataFrame:
    """Fall back to ``csv_records`` for runs whose JSON is missing, malformed or empty, to avoid losing their data."""
    valid_json_runs = (
        _filter_by_format(files, "json")
        .filter(_get_json_array_length() > 0)
        .select(*_RUN_KEY)
        .distinct()
    )
    return csv_records(
        lookup(_filter_by_format(files, "csv"), valid_json_runs, _RUN_KEY, "left_anti")
    )


def _is_retained(run_date: date, retention_days: int) -> Column:
    return col("snapshot_date") >= date_sub(lit(run_date), retention_days)


def filter_retained(
    snapshots: DataFrame, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Keep the snapshot files or records that are at most ``retention_days`` old on ``run_date``."""
    return snapshots.filter(_is_retained(run_date, retention_days))


def with_expiry(
    snapshots: DataFrame, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Add each snapshot's ``age_days`` on ``run_date`` and whether it has ``expired``."""
    age = datediff(lit(run_date), "snapshot_date")
    return snapshots.withColumns(
        {"age_days": age, "expired": ~_is_retained(run_date, retention_days)}
    )


def build_retention_report(
    files: DataFrame, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Report the expiry status, file count and size in bytes per source and snapshot date."""
    daily_totals = (
        _exclude_file_parts(files)
        .groupBy("data_type", "snapshot_date")
        .agg(
            count("*").alias("n_files"),
            F.sum(coalesce("n_bytes", octet_length("file_text"))).alias("n_bytes"),
        )
    )
    return with_expiry(daily_totals, run_date, retention_days).select(
        "data_type", "snapshot_date", "age_days", "expired", "n_files", "n_bytes"
    )
