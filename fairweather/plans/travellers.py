"""Traveller-facing jobs: the dashboard table, the city guides, and the notification outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, date_sub, explode, lit

from fairweather.functions.labels import EXCELLENT_THRESHOLD
from fairweather.operators import advice, dashboard, destinations, feed
from fairweather.operators.cities import get_city_details
from fairweather.operators.climate import with_climate_score
from fairweather.session import cached
from fairweather.sources.catalog import BUCKETS, CatalogTable
from fairweather.sources.datasets import dataset_path
from fairweather.sources.files import write_csv, write_parquet
from fairweather.sources.staging import publication
from fairweather.sources.tables import Table

_DASHBOARD_TABLE = "dashboard_months"
_GUIDE_SCHEMA = (
    "city string, country string, city_score double, best_months string, obs_date date, current_score int, "
    "recommendation string"
)
_WEATHER_SCHEMA = "temperature double, precipitation double, wind_speed double"
_FIRST_READING_SCHEMA = f"city string, obs_date date, {_WEATHER_SCHEMA}"
_NOTIFICATION_SCHEMA = (
    f"profile_id bigint, city string, obs_date date, score double, {_WEATHER_SCHEMA}"
)


def publish_typical_year(
    archive: DataFrame, batch: DataFrame, cities: DataFrame, output: str
) -> DataFrame:
    """Compute each tracked city's typical year from the archive and feed batch, publish it, and return the stored data.

    The result is written both as a Parquet dataset, so the dashboard can use ``output`` as its data directory, and as
    CSV. A rerun overwrites both outputs, and a run that fails at any point leaves both unchanged.
    """
    spark = archive.sparkSession
    monthly_df = dashboard.compute_typical_year(
        feed.build_merged_history(archive, batch), cities
    )
    with publication(spark, output) as staging_dir:
        write_csv(
            write_parquet(monthly_df, dataset_path(staging_dir, _DASHBOARD_TABLE)),
            f"{staging_dir}/{_DASHBOARD_TABLE}.csv",
        )
    return spark.read.schema(monthly_df.schema).parquet(
        dataset_path(output, _DASHBOARD_TABLE)
    )


def get_guide_table(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> CatalogTable:
    """Return the catalog table of guides, one row per city, which downstream consumers query with SQL."""
    return CatalogTable(spark, path, _GUIDE_SCHEMA, key=["city"], buckets=buckets)


def publish_guides(
    cities: DataFrame, climate: DataFrame, history: DataFrame, guide_table: CatalogTable
) -> None:
    """Atomically overwrite ``guide_table`` with the guides for the currently tracked cities.

    Each guide contains the city's mean score and three best months from ``climate``, plus the date, score and
    recommendation of its latest record in ``history``. Columns are null where the city has no matching rows.
    """
    best_months_df = destinations.build_best_month_lists(with_climate_score(climate))
    latest_df = advice.get_latest_conditions(history).withColumnRenamed(
        "score", "current_score"
    )
    guide_table.replace_all(
        get_city_details(cities)
        .join(best_months_df, "city", "left")
        .join(latest_df, "city", "left")
    )


def find_guide(guide_table: CatalogTable, city: str) -> DataFrame:
    """Look up a city's guide, using bucket pruning to scan only its bucket. The result is empty if it has no guide."""
    return guide_table.as_catalogued().filter(col("city") == city)


def get_outbox_table(spark: SparkSession, path: str) -> Table:
    """Return the outbox table of notifications awaiting delivery by a downstream sender."""
    return Table(
        spark,
        path,
        _NOTIFICATION_SCHEMA,
        key=("profile_id", *feed.CITY_DAY_KEY),
        dated_by="obs_date",
    )


def _merge_first_readings(existing_df: DataFrame, days: DataFrame) -> DataFrame:
    """Full outer join stored and incoming readings on city and date, preferring non-null values from ``existing_df``.

    The ``arrived`` column flags the city-days that are present in ``days``.
    """
    stored_df = existing_df.withColumnsRenamed(
        {name: f"stored_{name}" for name in dashboard.WEATHER_COLUMNS}
    )
    joined_df = stored_df.join(
        days.withColumn("arrived", lit(True)), list(feed.CITY_DAY_KEY), "full"
    )
    weather_cols = (
        coalesce(f"stored_{name}", name).alias(name)
        for name in dashboard.WEATHER_COLUMNS
    )
    return joined_df.select(
        *feed.CITY_DAY_KEY, *weather_cols, col("arrived").isNotNull().alias("arrived")
    )


def queue_notifications(
    profiles: DataFrame,
    batch: DataFrame,
    outbox: Table,
    min_score: float = EXCELLENT_THRESHOLD,
) -> None:
    """Insert the feed batch's ``dashboard.opportunities`` into the outbox, skipping any that are already queued.

    The first reading of each city-day is persisted in a state table under the outbox path, so each batch can look up
    the preceding days. A streak of good weather therefore triggers one notification regardless of batch boundaries.
    Late-arriving data never retracts a notification.
    """
    state_table = Table(
        outbox.spark,
        f"{outbox.path}/_city_days",
        _FIRST_READING_SCHEMA,
        feed.CITY_DAY_KEY,
        "obs_date",
        outbox.grain,
    )
    with cached(state_table.conformed(feed.city_days(batch)), fill=False) as days:
        lookup_keys_df = days.select(
            "city",
            explode(array("obs_date", date_sub("obs_date", 1))).alias("obs_date"),
        )
        periods = state_table.periods_of(lookup_keys_df)
        # List the existing files before the insert, so this batch's own rows are not read back.
        existing_df = state_table.read_to_write(periods).join(
            lookup_keys_df, list(feed.CITY_DAY_KEY), "left_semi"
        )
        state_table.insert_new(days, periods)
        incoming_df = (
            dashboard.with_previous_day_weather(
                _merge_first_readings(existing_df, days)
            )
            .filter("arrived")
            .drop("arrived")
        )
        outbox.insert_new(
            dashboard.opportunities(profiles, incoming_df, min_score), periods
        )
