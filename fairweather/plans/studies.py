"""Station time series and monthly climate analyses, each of which writes a directory of CSV tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairweather.operators import climate, destinations, series
from fairweather.operators.quartiles import compute_box_plot_stats
from fairweather.schemas import DATASET_SCHEMAS
from fairweather.session import cached
from fairweather.sources.files import deliver, read_csv, read_back_csv
from fairweather.sources.staging import publication

UNNAMED_CITY = "unnamed"

# CSV writers often format integers as floats when a column contains nulls, so epoch columns are read as doubles.
_DAILY_SCHEMA = (
    "station_id bigint, city string, obs_date date, temperature_2m_min double, temperature_2m_max double, "
    "temperature_2m_mean double, sunrise double, sunset double"
)


def _read_series(
    spark: SparkSession, path: str, schema: str, time_column: str, multiline: bool
) -> DataFrame:
    df = read_csv(spark, path, schema, {"date": time_column}, multiline)
    if time_column not in df.columns:
        raise ValueError(f"{path} has neither a column date nor {time_column}")
    defaults = {"station_id": lit(None).cast("bigint"), "city": lit(UNNAMED_CITY)}
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def _build_detail_tables(
    hourly_features: DataFrame, daily_features: DataFrame, charts: bool
) -> dict[str, DataFrame]:
    """Build the tables that accompany the summary, skipping any whose input columns are missing."""
    tables = {}
    if "temperature" in hourly_features.columns:
        tables["monthly_stats"] = series.monthly_stats(hourly_features)
        tables["diurnal_profile"] = series.diurnal_profile(hourly_features)
        if charts:
            tables["first_week"] = series.filter_first_n_days(hourly_features)
            tables["seasonal_boxes"] = series.seasonal_boxes(hourly_features)
    if series.SEASONAL_MEAN_ALIASES.keys() & set(daily_features.columns):
        tables["seasonal_stats"] = series.compute_seasonal_means(daily_features)
    if charts and {"amplitude", "day_length"} <= set(daily_features.columns):
        tables["amplitude_by_daylight"] = series.amplitude_by_daylight(daily_features)
    return tables


def run_series_analysis(
    spark: SparkSession,
    hourly_path: str,
    daily_path: str,
    output: str,
    charts: bool = False,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Analyse hourly and daily station CSVs per city, and return the output tables by name.

    A file without a ``city`` column is treated as a single series. Statistics whose input columns are missing are
    skipped; a missing or unreadable file fails the run. ``charts`` adds the tables used only for plotting.
    """
    hourly = _read_series(
        spark, hourly_path, DATASET_SCHEMAS["hourly_series"], "obs_time", multiline
    )
    daily = _read_series(spark, daily_path, _DAILY_SCHEMA, "obs_date", multiline)
    with cached(hourly, fill=False), cached(daily, fill=False), publication(
        spark, output
    ) as staging_dir:
        hourly_features = series.with_hourly_features(hourly)
        daily_features = series.with_daily_features(daily)
        # Write the summary first: it scans both series once in full, which materializes the caches for the other tables.
        tables = deliver(
            {"summary": series.summarize_by_city(hourly_features, daily_features)},
            staging_dir,
        )
        if detail_tables := _build_detail_tables(
            hourly_features, daily_features, charts
        ):
            tables |= deliver(detail_tables, staging_dir)
    return {
        name: read_back_csv(df, f"{output}/{name}.csv") for name, df in tables.items()
    }


def run_climate_study(
    monthly_climate: DataFrame, output: str, charts: bool = False
) -> dict[str, DataFrame]:
    """Score and summarize monthly climate data, recommend months, and return the output tables by name.

    ``charts`` adds the tables used only for plotting.
    """
    scored = climate.with_climate_score(monthly_climate)
    tables = {
        "scored_months": climate.with_score_breakdown(monthly_climate),
        "overview": climate.summarize_dataset(monthly_climate),
        "statistics": climate.describe(scored),
        "category_counts": climate.rank_categories(scored),
        "recommended_months": destinations.recommend_months(scored),
    }
    if charts:
        tables |= {
            "score_ranking": destinations.rank_cities_by_score(scored),
            "rain_ranking": destinations.rank_cities_by_precipitation(scored),
            "temperature_boxes": compute_box_plot_stats(
                scored, ["city"], "temperature_avg"
            ),
            "score_by_degree": climate.summarize_scores_by_degree(scored),
            "month_climatology": climate.month_climatology(scored),
            "score_matrix": destinations.build_score_matrix(scored),
        }
    return deliver(tables, output)
