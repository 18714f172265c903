"""Transform job: convert raw records into cleaned observations and monthly scores."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fairweather.days import ALL_DAYS, Days
from fairweather.operators import observations
from fairweather.schemas import MONTHLY_SCORE_SCHEMA, SCORED_OBSERVATION_SCHEMA
from fairweather.session import cached, run_concurrently
from fairweather.sources.files import read_published, write_csv_and_json, write_parquet
from fairweather.sources.snapshots import ARRIVAL_ORDER_COLUMNS, SnapshotStore
from fairweather.sources.staging import publication
from fairweather.sources.tables import UNDATED_PARTITION, Table

log = logging.getLogger(__name__)

CLEANED = "weather_cleaned"
SCORES = "weather_scores"
SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class TransformCounts:
    """Counts of the rows a run published and the records it quarantined for a malformed date."""

    cleaned: int
    set_aside: int


def _write_parquet_with_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Like ``write_parquet``, but also return the row count, collected as an observed metric during the write."""
    metrics = Observation()
    written_df = write_parquet(df.observe(metrics, F.count("*").alias("n_rows")), path)
    return written_df, metrics.get["n_rows"]


def quarantine_invalid_dates(records: DataFrame, output: str) -> int:
    """Write records with a malformed date to ``output`` for inspection, and return their count."""
    _, count = _write_parquet_with_count(
        observations.filter_invalid_dates(records), f"{output}/{SET_ASIDE}"
    )
    log.info("Set aside %d records with a malformed date in %s", count, output)
    return count


def publish_cleaned(scored: DataFrame, output: str) -> int:
    """Publish cleaned rows and their monthly scores to ``output``, and return the row count.

    The rows are also written as Parquet, which is the source for the CSV and JSON exports and for the next stage.
    All five outputs are replaced together or not at all. If there are no rows, the previous exports are kept.
    """
    output_df = scored.select(*StructType.fromDDL(SCORED_OBSERVATION_SCHEMA).names)
    with publication(scored.sparkSession, output) as staging_dir:
        cleaned, count = _write_parquet_with_count(
            output_df, f"{staging_dir}/{CLEANED}.parquet"
        )
        if count:
            run_concurrently(
                scored.sparkSession,
                lambda: write_csv_and_json(cleaned, f"{staging_dir}/{CLEANED}"),
                lambda: write_csv_and_json(
                    observations.monthly_scores(cleaned), f"{staging_dir}/{SCORES}"
                ),
            )
    log.info("Published %d cleaned rows in %s", count, output)
    return count


def transform_records(
    records: DataFrame,
    cities: DataFrame,
    output: str,
    aliases: DataFrame | None = None,
    arrival: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    strict: bool = False,
) -> int:
    """Clean typed records, publish the rows and their monthly scores to ``output``, and return the row count.

    A rerun overwrites both unless it produces no rows. The remaining arguments are passed to
    ``observations.clean_observations``.
    """
    return publish_cleaned(
        observations.clean_observations(
            records, cities, aliases, arrival, strict=strict
        ),
        output,
    )


def read_snapshot_records(
    raw_store: SnapshotStore, days: Days, recover: bool = False
) -> DataFrame:
    """Read typed records from the snapshots for ``days``, dropping columns that are not used downstream."""
    return raw_store.records(days, recover).drop(
        "time_of_day", "description", "lat", "lon"
    )


def run_transform(
    raw_store: SnapshotStore,
    cities: DataFrame,
    output: str,
    days: Days = ALL_DAYS,
    aliases: DataFrame | None = None,
    strict: bool = False,
    recover: bool = False,
) -> TransformCounts:
    """Transform the JSON snapshots for ``days``.

    Missing and corrupt files are treated as empty, unless ``recover`` is set and they can be recovered.
    """
    with cached(read_snapshot_records(raw_store, days, recover), fill=False) as records:
        n_quarantined = quarantine_invalid_dates(records, output)
        return TransformCounts(
            transform_records(records, cities, output, aliases, strict=strict),
            n_quarantined,
        )


def read_cleaned(
    spark: SparkSession, input_dir: str, schema: str = SCORED_OBSERVATION_SCHEMA
) -> DataFrame:
    """Read the cleaned observations published in ``input_dir``, using the columns of ``schema``."""
    return read_published(spark, f"{input_dir}/{CLEANED}", schema)


def read_cleaned_parquet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the latest run's cleaned Parquet output in ``input_dir``. It has one row per city-day and may be empty."""
    return spark.read.schema(SCORED_OBSERVATION_SCHEMA).parquet(
        f"{input_dir}/{CLEANED}.parquet"
    )


def read_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the monthly scores published in ``input_dir``."""
    return read_published(spark, f"{input_dir}/{SCORES}", MONTHLY_SCORE_SCHEMA)


def get_daily_scores_table(spark: SparkSession, path: str) -> Table:
    """Return the table of monthly scores computed by each daily run, partitioned by snapshot date."""
    schema = f"snapshot_date date, {MONTHLY_SCORE_SCHEMA}"
    key = ("snapshot_date", "city", "obs_month")
    return Table(spark, path, schema, key, dated_by="snapshot_date", grain="day")


def backfill_daily_scores(
    records: DataFrame, cities: DataFrame, score_table: Table, days: Days = ALL_DAYS
) -> None:
    """Backfill the scores that a standalone run for each of ``days`` would publish. Other partitions are unchanged.

    All days are processed in one Spark job, with the snapshot date as part of every key. A partition owned by this
    run (see ``Days.owned``) is cleared if it no longer has any scores.
    """
    group_columns = ["snapshot_date"]
    selected = observations.select_scoring_columns(records).filter(
        days.contains(col("snapshot_date"))
    )
    cleaned = observations.clean_observations(selected, cities, within=group_columns)
    input_periods = score_table.periods_of(selected)
    stored_days = [
        date.fromisoformat(period)
        for period in score_table.periods() - {UNDATED_PARTITION}
    ]
    periods_to_replace = {
        *input_periods,
        *(day.isoformat() for day in days.owned(stored_days, in_input=())),
    }
    score_table.replace_periods(
        observations.monthly_scores(cleaned, within=group_columns),
        sorted(periods_to_replace),
    )
