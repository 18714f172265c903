"""Preference score: rates a month using a traveller's weights and ideal temperature range."""

from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

# Points deducted per degree Celsius from the midpoint of the ideal range, per mm of rain and per km/h of wind.
TEMPERATURE_PENALTY = 5
RAIN_PENALTY = 10
WIND_PENALTY = 3


@dataclass(frozen=True)
class Preferences:
    """A traveller's weights and ideal temperature range, as scalars or, for a table of travellers, as columns.

    The defaults match the dashboard. Weights are relative and need not sum to 1.
    """

    temp_weight: float | Column = 0.4
    rain_weight: float | Column = 0.35
    wind_weight: float | Column = 0.25
    temp_low: float | Column = 22
    temp_high: float | Column = 28

    @classmethod
    def from_columns(cls) -> "Preferences":
        """Create preferences that read each field from the column of the same name."""
        return cls(*map(col, PREFERENCE_FIELDS))


PREFERENCE_FIELDS = tuple(field.name for field in fields(Preferences))
DEFAULT_PREFERENCES = Preferences()


class PreferenceComponents(NamedTuple):
    """Unweighted component scores. Each is non-negative, and 0 if its measurement is null."""

    temp_score: Column
    rain_score: Column
    wind_score: Column


def _score_from_penalty(penalty: Column) -> Column:
    return greatest(100 - penalty, lit(0.0))


def compute_preference_components(
    temperature: Column,
    precipitation: Column,
    wind_kmh: Column,
    wishes: Preferences = DEFAULT_PREFERENCES,
) -> PreferenceComponents:
    """Score each measurement. A temperature outside the ideal range is penalised by its distance from the midpoint."""
    midpoint_distance = F.abs(temperature - (wishes.temp_low + wishes.temp_high) / 2)
    temp_deviation = when(
        temperature.between(wishes.temp_low, wishes.temp_high), 0.0
    ).otherwise(midpoint_distance)
    return PreferenceComponents(
        _score_from_penalty(TEMPERATURE_PENALTY * temp_deviation),
        _score_from_penalty(RAIN_PENALTY * precipitation),
        _score_from_penalty(WIND_PENALTY * wind_kmh),
    )


def preference_score(
    temperature: Column,
    precipitation: Column,
    wind_kmh: Column,
    wishes: Preferences = DEFAULT_PREFERENCES,
) -> Column:
    """Return the weighted mean of the components, or 0 if all weights are 0.

    Negative rain or wind values can push the score above 100.
    """
    components = compute_preference_components(
        temperature, precipitation, wind_kmh, wishes
    )
    weighted_sum = (
        components.temp_score * wishes.temp_weight
        + components.rain_score * wishes.rain_weight
        + components.wind_score * wishes.wind_weight
    )
    total_weight = lit(wishes.temp_weight + wishes.rain_weight + wishes.wind_weight)
    return weighted_sum / when(total_weight > 0, total_weight).otherwise(1.0)
