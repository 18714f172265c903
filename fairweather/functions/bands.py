"""Banded scoring: each measure gets the points of its first matching band, and the points are summed."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fairweather.functions.numeric import Bounds


@dataclass(frozen=True)
class Criterion:
    """Points per band for one measure. Values that match no band, including null and NaN, get ``otherwise``."""

    measure: str
    bands: Mapping[Bounds, int]
    otherwise: int

    @property
    def most_points(self) -> int:
        """The maximum possible points for this measure."""
        return max(self.otherwise, *self.bands.values())

    def points(self) -> Column:
        """Return each row's points for this measure."""
        value = col(self.measure)
        cases = [(band.contains(value), points) for band, points in self.bands.items()]
        points_expr = when(*cases[0])
        for case in cases[1:]:
            points_expr = points_expr.when(*case)
        return points_expr.otherwise(self.otherwise)


Scale = Mapping[str, Criterion]

# Scoring bands for monthly climate data, in °C, mm per month, km/h and sunny days. Scores range from 20 to 100.
CLIMATE_SCALE: Scale = {
    "temp": Criterion(
        "temperature_avg",
        {
            Bounds(22, 28): 30,
            Bounds(18, 32): 25,
            Bounds(15, 35): 20,
            Bounds(10, 38): 15,
        },
        otherwise=5,
    ),
    "rain": Criterion(
        "precipitation_mm",
        {
            Bounds(high=30): 25,
            Bounds(high=50): 20,
            Bounds(high=80): 15,
            Bounds(high=120): 10,
        },
        otherwise=5,
    ),
    "wind": Criterion(
        "wind_speed_kmh",
        {Bounds(high=15): 20, Bounds(high=25): 15, Bounds(high=35): 10},
        otherwise=5,
    ),
    "sun": Criterion(
        "sunny_days",
        {
            Bounds(low=22): 25,
            Bounds(low=18): 20,
            Bounds(low=14): 15,
            Bounds(low=10): 10,
        },
        otherwise=5,
    ),
}

# Scoring bands for the daily feed, in °C, mm per day, km/h and % humidity. Scores range from 40 to 100.
DAILY_SCALE: Scale = {
    "temp": Criterion(
        "temperature",
        {Bounds(22, 28): 30, Bounds(18, 32): 25, Bounds(15, 35): 20},
        otherwise=10,
    ),
    "rain": Criterion(
        "precipitation", {Bounds(high=1): 25, Bounds(high=5): 20}, otherwise=10
    ),
    "wind": Criterion(
        "wind_speed", {Bounds(high=15): 20, Bounds(high=25): 15}, otherwise=10
    ),
    "humidity": Criterion(
        "humidity", {Bounds(40, 70): 25, Bounds(30, 80): 20}, otherwise=10
    ),
}


def banded_score(scale: Scale) -> Column:
    """Sum each row's points across all criteria in ``scale``."""
    return reduce(add, (criterion.points() for criterion in scale.values()))
