"""Queries over the inventory of raw snapshot files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import snapshots
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset
from fairweather.sources.files import write_parquet


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag JSON snapshots that the transform would treat as empty, and report whether a CSV fallback exists."""
    return snapshots.audit_json_files(read_dataset(spark, data_dir, "snapshot_files"))


def recover_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from the CSV copy for runs whose JSON snapshot is missing, malformed or empty."""
    return snapshots.recover_records_from_csv(
        read_dataset(spark, data_dir, "snapshot_files")
    )


def expire_raw_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 12, 31),
    retention_days: int = snapshots.RETENTION_DAYS,
) -> DataFrame:
    """Write the snapshots within the retention period to Parquet, and report expiry by source and date."""
    files = read_dataset(spark, data_dir, "snapshot_files")
    write_parquet(
        snapshots.filter_retained(files, run_date, retention_days),
        new_work_dir(spark, "retained"),
    )
    return snapshots.build_retention_report(files, run_date, retention_days)
