"""Queries over raw weather API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.operators import observations, responses
from fairweather.plans.etl import run_etl
from fairweather.plans.extract import run_extract
from fairweather.plans.morning import MorningPipeline
from fairweather.plans.response_cache import ResponseCache
from fairweather.schemas import HISTORICAL, REALTIME
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset
from fairweather.sources.snapshots import SnapshotStore


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(read_dataset(spark, data_dir, "api_responses"))


def _extract_source_records(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    raw_store = SnapshotStore(spark, new_work_dir(spark, "raw"))
    run_extract(read_dataset(spark, data_dir, "api_responses"), raw_store, [source])
    metadata_columns = (
        "response_id",
        "snapshot_date",
        "city",
        "country",
        "obs_date",
        "time_of_day",
    )
    records = observations.filter_valid_dates(raw_store.extracted(source))
    return records.select(
        *metadata_columns, *observations.MEASURES, "description", "lat", "lon"
    )


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API call as ``ok``, ``subscription_required`` or ``error``."""
    return responses.calls(_read_parsed_responses(spark, data_dir)).drop(
        "snapshot_date"
    )


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest geocoded location of each requested city."""
    return responses.extract_locations(_read_parsed_responses(spark, data_dir)).drop(
        "snapshot_date"
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 30 days to backfill for each geocoded city, flagging those already fetched."""
    return responses.backfill_plan(_read_parsed_responses(spark, data_dir))


def cache_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache geocode and historical responses, and return each with the number of API calls it would have saved."""
    cache = ResponseCache(spark, new_work_dir(spark, "cache"))
    cache.load(read_dataset(spark, data_dir, "api_responses"))
    return cache.savings()


def extract_realtime_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a realtime snapshot for each day with current-weather responses, and return the records."""
    return _extract_source_records(spark, data_dir, REALTIME).drop("lat", "lon")


def extract_historical_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a geocoded 30-day snapshot for each day with historical responses, and return the records."""
    return _extract_source_records(spark, data_dir, HISTORICAL)


def responses_to_best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL pipeline on all responses and return each city's top three months."""
    raw_responses = read_dataset(spark, data_dir, "api_responses")
    cities = read_dataset(spark, data_dir, "cities")
    return run_etl(raw_responses, cities, new_work_dir(spark, "etl")).best_months()


def scheduled_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the morning pipeline on all responses as of the latest fetch date, and return its recommendations."""
    raw_responses = read_dataset(spark, data_dir, "api_responses")
    cities = read_dataset(spark, data_dir, "cities")
    first_day, last_day = raw_responses.agg(
        F.min("fetched_at").cast("date"), F.max("fetched_at").cast("date")
    ).first()
    root = new_work_dir(spark, "morning")
    return MorningPipeline(
        raw_responses, cities, root, run_date=last_day or date.today(), since=first_day
    ).run()
