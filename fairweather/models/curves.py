"""Fit each city's annual temperature seasonality and long-term linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from fairweather.functions.dates import is_valid_month
from fairweather.models.regression import fit_per_group, annual_fourier_features

BASE_YEAR = 2020
MIN_MONTHS, MIN_CALENDAR_MONTHS = 24, 6


def fit_seasonal_curves(climate: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Fit ``intercept + trend_per_year * t + cos_weight * cos(2πt) + sin_weight * sin(2πt)`` per city.

    ``t`` is the time in years since January of ``base_year``. Cities with too few distinct months to separate
    seasonality from trend are excluded.
    """
    month = col("obs_month")
    valid_rows = climate.dropna(subset=["city", "obs_year", "temperature_avg"]).filter(
        is_valid_month(month)
    )
    n_calendar_months = bit_count(bit_or(expr("shiftleft(1, obs_month)")))
    eligible_cities = (
        valid_rows.select("city", "obs_year", "obs_month")
        .distinct()
        .groupBy("city")
        .agg(
            (
                (count("*") >= MIN_MONTHS) & (n_calendar_months >= MIN_CALENDAR_MONTHS)
            ).alias("enough")
        )
        .filter("enough")
    )
    year_fraction = (month - 1) / 12
    features = {"trend_per_year": col("obs_year") - float(base_year) + year_fraction}
    features |= annual_fourier_features(year_fraction)
    fits = fit_per_group(valid_rows, ["city"], col("temperature_avg"), features)
    return fits.join(eligible_cities, "city").select(
        "city", "n_values", "intercept", *features, "rmse"
    )
