"""Jobs that train a model, write its predictions, and evaluate it on held-out data."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fairweather.models import forecast, zones
from fairweather.sources.datasets import dataset_path
from fairweather.sources.files import write_csv, write_parquet


class Tested(NamedTuple):
    """Persisted predictions and their evaluation report."""

    predictions: DataFrame
    report: DataFrame


def run_forecast(daily: DataFrame, cutoff: date, output: str) -> Tested:
    """Forecast from the data up to ``cutoff``, and report the MAE per horizon against later observations."""
    forecasts = write_parquet(
        forecast.forecast(daily, cutoff), f"{output}/forecasts_{cutoff:%Y%m%d}.parquet"
    )
    errors = write_csv(
        forecast.compute_mae_by_horizon(forecasts),
        f"{output}/forecast_errors_{cutoff:%Y%m%d}.csv",
    )
    return Tested(forecasts, errors)


def run_zone_prediction(cities: DataFrame, climate: DataFrame, output: str) -> Tested:
    """Predict climate zones, report the accuracy, and write a copy of the city list with missing zones imputed."""
    predictions = write_parquet(
        zones.predict_zones(cities, climate), f"{output}/predicted_zones.parquet"
    )
    write_parquet(
        zones.impute_missing_zones(cities, predictions),
        dataset_path(output, "cities_with_zones"),
    )
    return Tested(
        predictions,
        write_csv(zones.accuracy(predictions), f"{output}/zone_accuracy.csv"),
    )
