"""Queries over raw observation records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fairweather.operators import observations
from fairweather.operators.cities import suggest_aliases, get_untracked_spellings
from fairweather.operators.observations import MEASURES
from fairweather.plans import export, load, transform
from fairweather.schemas import REALTIME
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.parse_raw_records(
        read_dataset(spark, data_dir, "raw_observations")
    )


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked city's top three months, computed from raw records without writing any output."""
    records = observations.select_scoring_columns(_records(spark, data_dir))
    cleaned = observations.clean_observations(
        records, read_dataset(spark, data_dir, "cities")
    )
    return observations.best_months(observations.monthly_scores(cleaned))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and realtime records into one typed table, quarantining those with malformed dates."""
    raw_df = read_dataset(spark, data_dir, "raw_observations")
    is_realtime = col("data_type") == REALTIME
    records = observations.union_sources(
        raw_df.filter(~is_realtime), raw_df.filter(is_realtime)
    )
    transform.quarantine_invalid_dates(records, new_work_dir(spark, "union"))
    common_columns = ("city", "country", "obs_date", *MEASURES, "obs_month", "obs_year")
    return observations.filter_valid_dates(records).select(
        "record_id", observations.get_source_priority(), *common_columns
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority record per city and date, with the version count before deduplication."""
    columns = ("city", "obs_date", "record_id", "data_type", "country", *MEASURES)
    records = observations.filter_valid_dates(_records(spark, data_dir)).select(
        *columns, "snapshot_date"
    )
    return observations.deduplicate_observations(records, count_as="n_versions").drop(
        "snapshot_date"
    )


def impute_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by non-null city and date, then impute missing measures with the city's monthly means."""
    columns = ("city", "obs_date", "record_id", *MEASURES)
    records = observations.filter_valid_dates(_records(spark, data_dir)).filter(
        col("city").isNotNull()
    )
    deduplicated = observations.deduplicate_observations(
        records.select(*columns, "obs_month", "data_type", "snapshot_date")
    )
    return observations.fill_with_monthly_means(deduplicated).select(
        *columns, "n_filled"
    )


def comfort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's comfort score, its components and a strict score that is null if an input is missing."""
    return observations.with_comfort_breakdown(_records(spark, data_dir)).select(
        "record_id",
        "city",
        "temp_part",
        "humidity_part",
        "wind_part",
        "score",
        "strict_score",
    )


def unlisted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spellings dropped by the city filter, each with its suggested tracked city."""
    aliases = read_dataset(spark, data_dir, "city_aliases")
    cities = read_dataset(spark, data_dir, "cities")
    return get_untracked_spellings(_records(spark, data_dir), aliases, cities)


def propose_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new aliases for spellings that differ from a tracked city only in case, accents or whitespace."""
    aliases = read_dataset(spark, data_dir, "city_aliases")
    cities = read_dataset(spark, data_dir, "cities")
    return suggest_aliases(_records(spark, data_dir), aliases, cities)


def monthly_scores_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly comfort scores, including records matched through a city alias."""
    aliases = read_dataset(spark, data_dir, "city_aliases")
    cities = read_dataset(spark, data_dir, "cities")
    cleaned = observations.clean_observations(
        observations.select_scoring_columns(_records(spark, data_dir)), cities, aliases
    )
    scores = observations.monthly_scores(
        cleaned, extra=[count_if("aliased").alias("n_aliased")]
    )
    return scores.select("city", "obs_month", "n_days", "n_aliased", "avg_score")


def approx_observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cities and city-days per month."""
    return observations.estimate_coverage(
        observations.filter_valid_dates(_records(spark, data_dir))
    )


def refresh_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the monthly comfort score table and return its contents."""
    score_table = load.get_score_table(spark, new_work_dir(spark, "scores"))
    load.refresh_scores(
        _records(spark, data_dir), read_dataset(spark, data_dir, "cities"), score_table
    )
    return score_table.read()


def load_weather_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned rows and scores, load their CSVs into the keyed tables, and return the best months."""
    root = new_work_dir(spark, "load")
    cities = read_dataset(spark, data_dir, "cities")
    processed_dir = f"{root}/processed"
    tables = load.WeatherTables(spark, f"{root}/tables")
    if transform.transform_records(
        _records(spark, data_dir), cities, processed_dir, arrival=["record_id"]
    ):
        tables.load(processed_dir)
    return tables.best_months()


def replay_daily_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the monthly scores that each snapshot date's run would have published."""
    score_table = transform.get_daily_scores_table(spark, new_work_dir(spark, "replay"))
    transform.backfill_daily_scores(
        _records(spark, data_dir), read_dataset(spark, data_dir, "cities"), score_table
    )
    return score_table.read()


def export_observation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records with a valid date as CSV and JSON, then read both files back."""
    base_path = f"{new_work_dir(spark, 'export')}/observations"
    export.export_observations(_records(spark, data_dir), base_path)
    return export.read_export(spark, base_path)
