from datetime import date, timedelta
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fairweather.models import clusters, curves, forecast, zones
from fairweather.models.regression import fit_per_group
from fairweather.queries import models
from fairweather.sources.datasets import read_dataset
from tests.support import assert_rows_equal, create_df, require_sample_dir

CUTOFF = date(2024, 12, 17)


def load_monthly_temperatures(data_dir):
    monthly_pdf = pd.read_parquet(f"{data_dir}/monthly_climate.parquet")
    return monthly_pdf[monthly_pdf.obs_month.between(1, 12)].dropna(
        subset=["city", "temperature_avg"]
    )


def make_climate_df(spark, annual_curves):
    rows = [
        {"city": f"city {city_index:03}", "obs_month": month, "temperature_avg": value}
        for city_index, curve in enumerate(annual_curves)
        for month, value in enumerate(curve, start=1)
    ]
    return create_df(spark, "monthly_climate", rows)


def assert_clusters_converged(result_pdf, annual_curves, n_clusters):
    """Verify the clustering by brute force. ``result_pdf`` must have the same row order as ``annual_curves``."""
    labels = result_pdf.cluster_id.to_numpy()
    centroids = {
        label: annual_curves[labels == label].mean(axis=0) for label in set(labels)
    }
    assigned_distances = np.linalg.norm(
        annual_curves - [centroids[label] for label in labels], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(annual_curves - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    quantile_bins = np.array_split(
        annual_curves[np.argsort(annual_curves.mean(axis=1))], 6
    )
    assert len(centroids) == n_clusters
    assert np.allclose(result_pdf.distance, assigned_distances) and np.allclose(
        result_pdf.annual_mean, annual_curves.mean(axis=1)
    )
    assert np.mean(assigned_distances <= min_distances + 1e-6) >= 0.99
    assert (assigned_distances**2).sum() <= sum(
        ((bin_curves - bin_curves.mean(axis=0)) ** 2).sum()
        for bin_curves in quantile_bins
        if len(bin_curves)
    ) + 1e-9


def test_climate_clusters_converge_and_are_independent_of_partitioning(
    spark, configure
):
    data_dir = require_sample_dir("sf0.01")
    profiles_pdf = (
        load_monthly_temperatures(data_dir)
        .pivot_table("temperature_avg", "city", "obs_month")
        .dropna()
    )
    result_df = models.climate_clusters(spark, data_dir)
    assert result_df.count() == len(profiles_pdf)
    assert_clusters_converged(
        result_df.toPandas().set_index("city").loc[profiles_pdf.index],
        profiles_pdf.to_numpy(),
        6,
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(
        clusters.cluster_cities(
            read_dataset(spark, data_dir, "monthly_climate").repartition(7)
        ),
        result_df,
    )


@pytest.mark.parametrize(
    ("levels", "n_groups"),
    [
        ([0.1] * 100 + [20 + n / 10 for n in range(10)], 6),
        ([0.1] * 7 + [5.3] * 2, 2),
        ([3.0], 1),
    ],
    ids=["most cities alike", "two distinct curves", "one city"],
)
def test_empty_clusters_are_reseeded_up_to_distinct_curve_count(
    spark, levels, n_groups
):
    annual_curves = np.outer(levels, np.ones(12))
    climate_df = make_climate_df(spark, [*annual_curves, [1.0] * 11 + [nan]])
    assert_clusters_converged(
        clusters.cluster_cities(climate_df).orderBy("city").toPandas(),
        annual_curves,
        n_groups,
    )


def test_seasonal_curve_fit_matches_numpy(spark):
    data_dir = require_sample_dir("sf0.01")
    expected = []
    for city, city_pdf in (
        load_monthly_temperatures(data_dir).dropna(subset=["obs_year"]).groupby("city")
    ):
        t = (city_pdf.obs_year - 2020 + (city_pdf.obs_month - 1) / 12).to_numpy()
        if len(set(t)) >= 24 and city_pdf.obs_month.nunique() >= 6:
            design_matrix = np.column_stack(
                [np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(
                design_matrix, city_pdf.temperature_avg
            )
            expected.append(
                (
                    city,
                    len(t),
                    *coefficients.tolist(),
                    float(residual_sum_squares / len(t)) ** 0.5,
                )
            )
    assert_rows_equal(models.seasonal_curve_fit(spark, data_dir), expected)


def test_seasonal_curve_fit_requires_enough_distinct_months_and_ignores_invalid_rows(
    spark,
):
    def make_monthly_rows(city, n_years, n_months):
        return [
            (city, 2020 + year, month + 1, 7.0)
            for year in range(n_years)
            for month in range(n_months)
        ]

    invalid_rows = [
        ("Flat", None, 1, 99.0),
        ("Flat", 2020, 13, 99.0),
        ("Flat", 2020, 1, nan),
        (None, 2020, 1, 99.0),
    ]
    rows = (
        make_monthly_rows("Flat", 4, 6)
        + make_monthly_rows("Five months", 9, 5)
        + make_monthly_rows("One year twice", 1, 12) * 2
        + invalid_rows
    )
    climate_df = create_df(
        spark, "city string, obs_year int, obs_month int, temperature_avg double", rows
    )
    assert_rows_equal(
        curves.fit_seasonal_curves(climate_df), [("Flat", 24, 7.0, 0.0, 0.0, 0.0, 0.0)]
    )


def test_ridge_shrinks_coefficients_and_solves_underdetermined_fit(spark):
    df = create_df(
        spark,
        "grp string, x double, y double",
        [("line", -1, 1), ("line", 1, 5), ("point", 2, 4)],
    )

    def fit(ridge):
        return fit_per_group(df, ["grp"], col("y"), {"slope": col("x")}, ridge).drop(
            "n_values"
        )

    assert_rows_equal(fit(0), [("line", 2.0, 3.0, 0.0), ("point", None, None, None)])
    assert_rows_equal(fit(2), [("line", 1.0, 3.0, 1.0), ("point", 0.0, 4.0, 0.0)])


def test_forecast_beats_last_value_baseline_on_holdout(spark):
    mae_pdf = forecast.compute_mae_by_horizon(
        models.forecast_temperature(spark, require_sample_dir("sf0.1"))
    ).toPandas()
    assert (
        sorted(mae_pdf.horizon) == list(range(7, 15)) and mae_pdf.n_actuals.sum() >= 500
    )
    assert (
        mae_pdf.model_error @ mae_pdf.n_actuals
        <= 0.9 * mae_pdf.last_value_error @ mae_pdf.n_actuals
    )


def test_forecast_does_not_leak_data_after_cutoff(spark, sample):
    daily_df = read_dataset(spark, sample, "daily_series")
    expected_df = forecast.forecast(daily_df.where(col("obs_date") <= CUTOFF), CUTOFF)
    assert_rows_equal(
        forecast.forecast(daily_df, CUTOFF).drop("actual"), expected_df.drop("actual")
    )


def test_forecast_requires_sixty_days_of_history_and_recent_observation(spark):
    def make_daily_rows(city, n_days, days_before_cutoff, temperature=10.0):
        return [
            (city, CUTOFF - timedelta(days=days_before_cutoff + n), temperature)
            for n in range(n_days)
        ]

    rows = (
        make_daily_rows("Enough", 60, 6)
        + make_daily_rows("Short", 59, 0) * 2
        + make_daily_rows("Silent", 90, 7)
        + make_daily_rows(None, 90, 0)
    )
    rows += (
        make_daily_rows("Enough", 1, 0, nan)
        + make_daily_rows("Enough", 1, -7, 3.0)
        + make_daily_rows("Enough", 1, -7, 5.0)
    )
    daily_df = create_df(
        spark, "city string, obs_date date, temperature_2m_mean double", rows
    )
    assert_rows_equal(
        forecast.forecast(daily_df, CUTOFF, horizons=[7, 8]),
        [
            ("Enough", 7, date(2024, 12, 24), 10.0, 4.0, 10.0),
            ("Enough", 8, date(2024, 12, 25), 10.0, None, 10.0),
        ],
    )


def test_zone_prediction_meets_holdout_accuracy_without_label_leakage(spark):
    data_dir = require_sample_dir("sf0.1")
    predictions_df = models.predict_climate_zone(spark, data_dir)
    holdout_metrics = (
        zones.accuracy(predictions_df).where("data_split = 'test'").first()
    )
    assert holdout_metrics.n_cities >= 100 and holdout_metrics.accuracy >= 0.85

    masked_zone = when(col("city_id") % 5 == 0, "hidden").otherwise(col("climate_zone"))
    cities_df = read_dataset(spark, data_dir, "cities").withColumn(
        "climate_zone", masked_zone
    )
    masked_predictions_df = zones.predict_zones(
        cities_df, read_dataset(spark, data_dir, "monthly_climate").repartition(5)
    )
    assert_rows_equal(
        masked_predictions_df.select("city_name", "predicted_zone"),
        predictions_df.select("city_name", "predicted_zone"),
    )


def test_zone_is_predicted_for_missing_features_unless_training_set_is_empty(spark):
    city_rows = [
        (1, "Hot", "arid", 30.0),
        (2, "Cold", "subpolar", -5.0),
        (5, "Warm", "x", 25.0),
        (6, "Blank", None, nan),
    ]
    cities_df = create_df(
        spark,
        "cities",
        [
            {"city_id": n, "city_name": name, "climate_zone": z}
            for n, name, z, _ in city_rows
        ],
    )
    climate_df = create_df(
        spark,
        "monthly_climate",
        [{"city": name, "temperature_avg": t} for _, name, _, t in city_rows],
    )
    predictions_df = zones.predict_zones(cities_df, climate_df)
    predicted_zones = dict(
        predictions_df.select("city_name", "predicted_zone").collect()
    )
    assert predicted_zones == {
        "Hot": "arid",
        "Cold": "subpolar",
        "Warm": "arid",
        "Blank": "arid",
    }
    imputed_zones = dict(
        zones.impute_missing_zones(cities_df, predictions_df)
        .select("city_name", "climate_zone")
        .collect()
    )
    assert imputed_zones == {**predicted_zones, "Warm": "x"}
    untrained_predictions_df = zones.predict_zones(
        cities_df.where("city_id >= 5"), climate_df
    )
    assert_rows_equal(
        untrained_predictions_df.select("data_split", "predicted_zone"),
        [("test", None), ("unlabelled", None)],
    )


def test_zone_predictions_are_independent_of_batch_size(spark, monkeypatch):
    city_rows = [(5 * n + 1, f"Town {n}", f"zone {n:02}", 3.0 * n) for n in range(12)]
    city_rows += [
        (2, "Twin", "zone 07", 21.0),
        (5, "Warm", "unseen", 29.5),
        (10, "Blank", None, nan),
    ]
    cities_df = create_df(
        spark,
        "cities",
        [
            {"city_id": n, "city_name": name, "climate_zone": z}
            for n, name, z, _ in city_rows
        ],
    )
    climate_df = create_df(
        spark,
        "monthly_climate",
        [{"city": name, "temperature_avg": t} for _, name, _, t in city_rows],
    )
    expected = {name: zone for _, name, zone, _ in city_rows} | {
        "Warm": "zone 10",
        "Blank": "zone 07",
    }
    for batch_size in (zones.ZONES_AT_ONCE, 3):
        monkeypatch.setattr(zones, "ZONES_AT_ONCE", batch_size)
        assert (
            dict(
                zones.predict_zones(cities_df, climate_df)
                .select("city_name", "predicted_zone")
                .collect()
            )
            == expected
        )
