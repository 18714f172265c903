"""End-to-end extract, transform and load pipeline."""

from pyspark.sql import DataFrame

from fairweather.days import ALL_DAYS, Days
from fairweather.plans.archive import ObservationArchive
from fairweather.plans.extract import run_extract
from fairweather.plans.load import WeatherTables
from fairweather.plans.transform import (
    publish_cleaned,
    read_cleaned_parquet,
    quarantine_invalid_dates,
    read_snapshot_records,
)
from fairweather.session import cached
from fairweather.sources.snapshots import SnapshotStore


def run_etl(
    landed_df: DataFrame, cities: DataFrame, root: str, days: Days = ALL_DAYS
) -> WeatherTables:
    """Process the responses fetched on ``days`` through ``<root>/raw`` and ``/processed`` into ``/tables``.

    New records are deduplicated against those of all earlier runs, stored in ``<root>/archive``, so incremental daily
    runs produce the same tables as a single run over all those days. Each affected month is written to
    ``/processed`` in full.

    Each stage reads only the stored output of the previous stage, so it can also run independently. Stages are
    idempotent, so retrying after a failure at any point produces the same tables, provided the retry happens before
    other days are processed. A run with no observations for any tracked city leaves the tables unchanged.
    """
    spark = landed_df.sparkSession
    raw_store = SnapshotStore(spark, f"{root}/raw")
    processed_dir = f"{root}/processed"
    archive = ObservationArchive(spark, f"{root}/archive")
    tables = WeatherTables(spark, f"{root}/tables")
    run_extract(landed_df, raw_store, days=days)
    with cached(read_snapshot_records(raw_store, days), fill=False) as records:
        quarantine_invalid_dates(records, processed_dir)
        n_cleaned = publish_cleaned(archive.take_in(records, cities), processed_dir)
    if n_cleaned:
        cleaned_df = read_cleaned_parquet(spark, processed_dir)
        archive.total_up(cleaned_df)
        tables.update(cleaned_df, archive.monthly_scores())
    return tables
