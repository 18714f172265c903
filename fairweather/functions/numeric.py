"""Numeric column functions: parsing, missing values, bounds and rounding."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, nanvl, rint, when

# Differences below this are floating-point error from summation order, not real differences in the data.
TOLERANCE = 1e-9

_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of values. An end set to ``None`` is unbounded."""

    low: float | None = None
    high: float | None = None

    def contains(self, value: Column) -> Column:
        """Check whether ``value`` is in the range. Returns null for null and false for NaN."""
        # Spark sorts NaN above infinity, so the upper check is needed even when there is no upper bound.
        within_upper = value <= (math.inf if self.high is None else self.high)
        return within_upper if self.low is None else (value >= self.low) & within_upper

    def clamp(self, value: Column) -> Column:
        """Clamp ``value`` to the range. Returns null for null and NaN."""
        clamped = when(isnan(value), None)
        if self.low is not None:
            clamped = clamped.when(value < self.low, self.low)
        if self.high is not None:
            clamped = clamped.when(value > self.high, self.high)
        return clamped.otherwise(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons never match it."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite numbers and maps the rest to NaN, while evaluating ``value`` only once.
    return nan_to_null(value % math.inf)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, ignoring surrounding whitespace. Returns null for ``12,5``, ``NaN``, ``3f``, etc."""
    return finite(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties going to the even digit.

    A value within ``TOLERANCE`` of a midpoint counts as a tie, so a mean rounds the same way regardless of how
    its rows were partitioned.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(
        F.abs(scaled - nearest_half) <= TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
    # Adding zero normalises -0.0 to 0.0.
    return rint(snapped) / scale + 0.0


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that treats values as equal if they match to nine decimal places."""
    return rint(value * 1e9)
