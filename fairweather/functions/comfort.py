"""Comfort score: a continuous rating of an observation based on temperature, humidity and wind."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, when

# Each component starts at 100 and is penalized per unit (°C, %, m/s) of deviation from ideal weather.
IDEAL_TEMPERATURE, IDEAL_HUMIDITY = 22.5, 50
TEMPERATURE_PENALTY = 4
HUMIDITY_PENALTY = 2
WIND_PENALTY = 10
# The weights sum to 0.8, so ideal weather scores 80.
TEMPERATURE_WEIGHT = 0.4
HUMIDITY_WEIGHT = 0.2
WIND_WEIGHT = 0.2


class ComfortComponents(NamedTuple):
    """Unweighted score components. Temperature and humidity may be negative or null; wind is at least 0."""

    temp_part: Column
    humidity_part: Column
    wind_part: Column


def compute_comfort_components(
    temperature: Column, humidity: Column, wind_ms: Column
) -> ComfortComponents:
    """Score each measure independently. A null wind speed scores 0."""
    return ComfortComponents(
        100 - TEMPERATURE_PENALTY * F.abs(temperature - IDEAL_TEMPERATURE),
        100 - HUMIDITY_PENALTY * F.abs(humidity - IDEAL_HUMIDITY),
        greatest(100 - WIND_PENALTY * wind_ms, lit(0.0)),
    )


def comfort_score(
    temperature: Column, humidity: Column, wind_ms: Column, strict: bool = False
) -> Column:
    """Return the weighted sum of the components, clamped to 0..100.

    In published scores, an observation with null temperature or humidity scores 100. With ``strict``, the score
    is null instead unless all three measures are present.
    """
    components = compute_comfort_components(temperature, humidity, wind_ms)
    weighted_sum = (
        TEMPERATURE_WEIGHT * components.temp_part
        + HUMIDITY_WEIGHT * components.humidity_part
        + WIND_WEIGHT * components.wind_part
    )
    score = greatest(least(weighted_sum, lit(100.0)), lit(0.0))
    if strict:
        return when(
            temperature.isNotNull() & humidity.isNotNull() & wind_ms.isNotNull(), score
        )
    return score
