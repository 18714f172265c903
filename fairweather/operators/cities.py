"""Operations on the tracked cities and their name aliases.

Names are matched exactly. Callers first reduce their input to a bounded number of rows per city,
so joins against the city list have no skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    lit,
    posexplode,
    trim,
)

from fairweather.operators.dedup import keep_first_per_key
from fairweather.operators.joins import lookup


def create_cities_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame of tracked cities from ``names``, with generated ids and null attributes."""
    id_and_name = posexplode(lit(list(names)).cast("array<string>")).alias(
        "city_id", "city_name"
    )
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    return (
        spark.range(1, numPartitions=1)
        .select(id_and_name)
        .withColumns(
            {
                "city_id": col("city_id").cast("bigint"),
                "country": null_string,
                "latitude": null_double,
                "longitude": null_double,
                "timezone": null_string,
                "climate_zone": null_string,
            }
        )
    )


def get_tracked_city_names(cities: DataFrame) -> DataFrame:
    """Return the distinct tracked city names as ``city``."""
    return cities.select(col("city_name").alias("city")).distinct()


def get_city_details(cities: DataFrame) -> DataFrame:
    """Deduplicate cities by name, keeping the lowest ``city_id``, and rename ``city_name`` to ``city``."""
    return keep_first_per_key(cities, ["city_name"], ["city_id"]).withColumnRenamed(
        "city_name", "city"
    )


def filter_tracked_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep the rows whose ``city`` is tracked."""
    return df.join(get_tracked_city_names(cities), "city", "left_semi")


def with_tracked_flag(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a boolean ``tracked`` column indicating whether each row's ``city`` is tracked."""
    tracked_names = get_tracked_city_names(cities).withColumn("tracked", lit(True))
    return df.join(tracked_names, "city", "left").fillna({"tracked": False})


def get_alias_mapping(aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each untracked alias (``city``) to its tracked name (``suggested_city``).

    If an alias has several targets, the first in code point order is used.
    """
    tracked_names = get_tracked_city_names(cities)
    alias_pairs = aliases.select(
        col("alias_name").alias("spelling"), col("city_name").alias("city")
    ).dropna()
    return (
        lookup(alias_pairs, tracked_names, ["city"], "left_semi")
        .groupBy("spelling")
        .agg(F.min("city").alias("suggested_city"))
        .withColumnRenamed("spelling", "city")
        .join(tracked_names, "city", "left_anti")
    )


def resolve_aliases(df: DataFrame, aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """Replace known aliases in ``city`` with the tracked name, and flag those rows as ``aliased``."""
    return (
        df.join(get_alias_mapping(aliases, cities), "city", "left")
        .withColumns(
            {
                "city": coalesce("suggested_city", "city"),
                "aliased": col("suggested_city").isNotNull(),
            }
        )
        .drop("suggested_city")
    )


def get_untracked_spellings(
    records: DataFrame, aliases: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the spellings dropped by the city filter, with their row counts and suggested tracked city."""
    return (
        records.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("data_type") == "realtime").alias("n_realtime"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .join(get_tracked_city_names(cities), "city", "left_anti")
        .join(get_alias_mapping(aliases, cities), "city", "left")
    )


def suggest_aliases(
    records: DataFrame, aliases: DataFrame, cities: DataFrame
) -> DataFrame:
    """Suggest aliases for unmapped spellings that match a tracked name after trimming, ignoring case and accents.

    If ``n_candidates`` is above 1, the match is ambiguous: the first name is returned and needs manual review.
    """
    match_key = collate(trim("city"), "UNICODE_CI_AI").alias("loose_name")
    candidates = (
        get_tracked_city_names(cities)
        .groupBy(match_key)
        .agg(F.min("city").alias("city_name"), count("*").alias("n_candidates"))
    )
    unmapped = (
        get_untracked_spellings(records, aliases, cities)
        .filter(col("suggested_city").isNull())
        .select(match_key, col("city").alias("alias_name"), "n_rows")
    )
    return unmapped.join(candidates, "loose_name").select(
        "alias_name", "city_name", "n_candidates", "n_rows"
    )
