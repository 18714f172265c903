"""Daily job: clean the day's feed, merge it into the history, and publish recommendations and a quality report.

Raw batches are CSV files or directories named ``weather_raw_<yyyyMMdd>*``. Every output except the history has
the run date in its name and is overwritten on retry; the history only receives inserts of new city-days. The
recommendations and report include archived days and are computed from stored totals, so a run reads only the
months that have changed.
"""

import logging
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from fairweather.functions.dates import to_epoch_micros
from fairweather.operators import advice, feed, quality
from fairweather.operators.cities import filter_tracked_cities
from fairweather.operators.snapshots import RETENTION_DAYS
from fairweather.plans.history import (
    get_history_table,
    refresh_history_totals,
    merge_feed,
    archive_old_rows,
)
from fairweather.schemas import DATASET_SCHEMAS
from fairweather.session import cached, run_concurrently
from fairweather.sources.files import (
    read_csv,
    read_back_csv,
    write_csv,
    write_json,
    write_keyed_json,
)
from fairweather.sources.paths import list_dir
from fairweather.sources.staging import publication
from fairweather.sources.tables import Table

log = logging.getLogger(__name__)

HISTORY = "history"
_BATCH_NAME_PATTERN = re.compile(r"weather_raw_(\d{8})")
# Maps internal column names to the field names in the published quality report.
_REPORT_FIELD_MAPPING = {
    "run_date": "execution_date",
    "avg_score": "avg_tourism_score",
    "freshness_days": "data_freshness",
    "issues": "quality_issues",
}


@dataclass(frozen=True)
class DailyResult:
    """The outputs of a daily run and the paths of the raw batches past their retention period."""

    cleaning_audit: DataFrame
    city_status: DataFrame
    quality_report: DataFrame
    expired_batches: list[str]


def _format_date_stamp(day: date) -> str:
    return f"{day:%Y%m%d}"


def _list_batch_date_stamps(spark: SparkSession, raw: str) -> dict[str, str]:
    matches = (_BATCH_NAME_PATTERN.match(name) for name in list_dir(spark, raw))
    return {f"{raw}/{match.string}": match[1] for match in matches if match}


def read_raw_feed(
    spark: SparkSession, raw: str, run_date: date, multiline: bool = False
) -> DataFrame:
    """Read the raw batches for ``run_date``. A missing ``feed_id`` column is derived from the extraction time."""
    paths = [
        path
        for path, date_stamp in _list_batch_date_stamps(spark, raw).items()
        if date_stamp == _format_date_stamp(run_date)
    ]
    if not paths:
        raise FileNotFoundError(f"No feed batch of {run_date} in {raw}")
    feed_df = read_csv(
        spark, paths, DATASET_SCHEMAS["daily_feed"], {"date": "obs_date"}, multiline
    )
    if "feed_id" in feed_df.columns:
        return feed_df
    return feed_df.withColumn(
        "feed_id", coalesce(to_epoch_micros(col("extracted_at")), lit(0))
    )


def expired_batches(
    spark: SparkSession, raw: str, run_date: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """List the paths of the raw batches that are more than ``retention_days`` old, without deleting them."""
    cutoff_stamp = _format_date_stamp(run_date - timedelta(days=retention_days))
    return [
        path
        for path, date_stamp in _list_batch_date_stamps(spark, raw).items()
        if date_stamp < cutoff_stamp
    ]


def publish_recommendations(
    status: DataFrame, output: str, run_date: date
) -> DataFrame:
    """Write the city status as a dated CSV and a dated JSON object keyed by city, and return the written CSV rows."""
    base_name = f"tourism_recommendations_{_format_date_stamp(run_date)}"
    current_conditions = struct(
        col("current_temperature").alias("temperature"),
        col("current_score").alias("tourism_score"),
    )
    with publication(status.sparkSession, output) as staging_dir:
        recommendations = write_csv(status, f"{staging_dir}/{base_name}.csv").select(
            "city",
            "avg_score",
            "best_score",
            current_conditions.alias("current_conditions"),
            "recommendation",
        )
        write_keyed_json(recommendations, "city", f"{staging_dir}/{base_name}.json")
    return read_back_csv(status, f"{output}/{base_name}.csv")


def publish_quality_report(report: DataFrame, output: str, run_date: date) -> DataFrame:
    """Write a quality report as one dated JSON object, log a warning for any issues, and return the written report."""
    path = f"{output}/quality_report_{_format_date_stamp(run_date)}.json"
    written_df = write_json(
        report.withColumnsRenamed(_REPORT_FIELD_MAPPING), path
    ).toDF(*report.columns)
    if issues := written_df.first().issues:
        log.warning(
            "The quality report of %s has issues: %s", run_date, "; ".join(issues)
        )
    return written_df


def _publish_status_and_quality_report(
    history: Table, cities: DataFrame, output: str, run_date: date
) -> list[DataFrame]:
    """Publish and return the status of the tracked cities and the quality report."""
    totals = refresh_history_totals(history)
    return run_concurrently(
        history.spark,
        lambda: publish_recommendations(
            filter_tracked_cities(advice.status_from_totals(totals), cities),
            output,
            run_date,
        ),
        lambda: publish_quality_report(
            quality.build_report_from_totals(totals, run_date), output, run_date
        ),
    )


def advise(
    batch: DataFrame,
    history: Table,
    archive: Table,
    cities: DataFrame,
    output: str,
    run_date: date,
    cutoff: date | None = None,
) -> list[DataFrame]:
    """Archive rows before ``cutoff``, merge a feed ``batch``, then publish and return the status and quality report.

    Archiving does not affect either output. Retrying after a failure at any point does not lose or duplicate rows.
    """
    if cutoff:
        archive_old_rows(history, archive, cutoff)
    merge_feed(batch, history)
    return _publish_status_and_quality_report(history, cities, output, run_date)


def run_daily(
    spark: SparkSession,
    raw: str,
    output: str,
    cities: DataFrame,
    run_date: date,
    multiline: bool = False,
) -> DailyResult:
    """Run the job for ``run_date``. Fails before writing anything if that date has no raw batch."""
    history = get_history_table(spark, f"{output}/{HISTORY}")
    with cached(read_raw_feed(spark, raw, run_date, multiline)) as batch, cached(
        feed.clean(batch)
    ) as cleaned_df:
        audit, *_ = run_concurrently(
            spark,
            lambda: write_csv(
                feed.cleaning_audit(batch),
                f"{output}/cleaning_audit_{_format_date_stamp(run_date)}.csv",
            ),
            lambda: write_csv(
                cleaned_df, f"{output}/weather_clean_{_format_date_stamp(run_date)}.csv"
            ),
            lambda: merge_feed(cleaned_df, history),
        )
    status, report = _publish_status_and_quality_report(
        history, cities, output, run_date
    )
    expired_paths = expired_batches(spark, raw, run_date)
    log.info(
        "Finished the daily run of %s; expired raw batches: %s", run_date, expired_paths
    )
    return DailyResult(audit, status, report, expired_paths)
