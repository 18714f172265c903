"""Nearest-centroid classifier that predicts climate zones for unlabelled cities.

Each city is represented by a standardised feature vector and assigned to the zone with the nearest centroid.
Centroids are robust to occasional label noise, and missing features are ignored.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    log1p,
    pmod,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from fairweather.functions.dates import is_valid_month
from fairweather.functions.numeric import Bounds, finite
from fairweather.models.centres import mean_vector, squared_distances
from fairweather.operators.cities import get_city_details
from fairweather.operators.climate import MEASURES
from fairweather.operators.joins import lookup
from fairweather.session import checkpoint_to_shared_dir, materialize_to_parquet

# Labelled cities whose id is a multiple of this value form the test set.
TEST_SPLIT_MODULUS = 5
# Approximate number of zones per query plan. Zone labels are free text, so their cardinality is unbounded.
ZONES_AT_ONCE = 256
FEATURES = (
    "warmth",
    "warmth_swing",
    "rain",
    "rain_swing",
    "wind",
    "humidity",
    "sun",
    "polewardness",
)


def build_city_features(cities: DataFrame, climate: DataFrame) -> DataFrame:
    """Return the ``FEATURES``, ``known_zone`` and ``data_split`` of each tracked city that has climate rows."""
    month = when(is_valid_month(col("obs_month")), col("obs_month"))
    monthly_means = climate.groupBy("city", month).agg(
        *(avg(finite(col(name))).alias(name) for name in MEASURES)
    )
    weather_features = monthly_means.groupBy("city").agg(
        avg("temperature_avg").alias("warmth"),
        stddev_pop("temperature_avg").alias("warmth_swing"),
        log1p(Bounds(low=0).clamp(avg("precipitation_mm"))).alias("rain"),
        log1p(stddev_pop("precipitation_mm")).alias("rain_swing"),
        avg("wind_speed_kmh").alias("wind"),
        avg("humidity_percent").alias("humidity"),
        avg("sunny_days").alias("sun"),
    )
    split = (
        when(col("climate_zone").isNull(), "unlabelled")
        .when(col("city_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        get_city_details(cities)
        .join(weather_features, "city")
        .withColumn("polewardness", F.abs(finite(col("latitude"))))
        .select(
            col("city").alias("city_name"),
            "city_id",
            col("climate_zone").alias("known_zone"),
            split.alias("data_split"),
            *FEATURES,
        )
    )


def _with_best_zone(cities: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone nearest to each city's ``vector`` as ``best``, processing the materialized ``zones`` in batches.

    Ties, such as for a city with no known features, are broken by the most frequent zone and then by name.
    """
    cities = cities.withColumn(
        "best", lit(None).cast("struct<gap: double, rarity: bigint, zone: string>")
    )
    n_batches = math.ceil(zones.count() / ZONES_AT_ONCE)
    for batch_index in range(n_batches):
        if batch := zones.filter(
            pmod(xxhash64("known_zone"), lit(n_batches)) == batch_index
        ).collect():
            candidates = arrays_zip(
                squared_distances(col("vector"), [zone.centre for zone in batch]).alias(
                    "gap"
                ),
                lit([-zone.n_cities for zone in batch])
                .cast("array<bigint>")
                .alias("rarity"),
                lit([zone.known_zone for zone in batch]).alias("zone"),
            )
            previous = checkpoint_to_shared_dir(cities) if batch_index else cities
            cities = previous.withColumn("best", least("best", array_min(candidates)))
    return cities


def predict_zones(cities: DataFrame, climate: DataFrame) -> DataFrame:
    """Return a ``predicted_zone`` for each city from ``build_city_features``; null if the training set is empty."""
    features = checkpoint_to_shared_dir(build_city_features(cities, climate))
    training = features.filter(col("data_split") == "train")
    feature_stats = training.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    standardised = array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        )
    )
    centroid = transform(
        mean_vector(standardised, len(FEATURES)), lambda x: coalesce(x, lit(0.0))
    )
    zones = training.groupBy("known_zone").agg(
        centroid.alias("centre"), count("*").alias("n_cities")
    )
    matched = _with_best_zone(
        features.withColumn("vector", standardised).drop(*FEATURES),
        materialize_to_parquet(zones),
    )
    return matched.withColumn("predicted_zone", col("best.zone")).drop("vector", "best")


def impute_missing_zones(cities: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill null ``climate_zone`` values in ``cities`` with the predicted zone, where available."""
    joined = lookup(
        cities, predictions.select("city_name", "predicted_zone"), ["city_name"], "left"
    )
    return joined.withColumn(
        "climate_zone", coalesce("climate_zone", "predicted_zone")
    ).select(*cities.columns)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for the train and test splits."""
    is_correct = (col("predicted_zone") == col("known_zone")).cast("double")
    labelled = predictions.filter(col("known_zone").isNotNull())
    return labelled.groupBy("data_split").agg(
        count("*").alias("n_cities"), avg(is_correct).alias("accuracy")
    )
