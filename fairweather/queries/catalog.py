"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairweather.queries import (
    climate,
    dashboard,
    feed,
    models,
    observations,
    responses,
    series,
    snapshots,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        responses,
        snapshots,
        observations,
        feed,
        series,
        climate,
        dashboard,
        warehouse,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
