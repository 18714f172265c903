"""Tests that compare approximate, sketch-based queries with exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_date

from fairweather.operators.observations import estimate_coverage
from fairweather.queries import observations, observations_sql, series, series_sql
from tests.support import assert_rows_equal, connect_duckdb, require_sample_dir


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else require_sample_dir(request.param)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, folder):
    groups = connect_duckdb(folder).sql(
        f"SELECT (city, season), list(temperature) FROM ({series_sql.HOURLY_FEATURES}) "
        "WHERE city IS NOT NULL AND temperature IS NOT NULL GROUP BY city, season"
    )
    values_by_group = {
        key: np.array(temperatures) for key, temperatures in groups.fetchall()
    }
    estimates = series.approx_temperature_quartiles(spark, folder).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.city, row.season]
        assert (row.n_values, row.min_temp, row.max_temp) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_temp <= row.q1 <= row.median <= row.q3 <= row.max_temp
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_coverage_is_exact_at_low_cardinality(spark, folder):
    expected = connect_duckdb(folder).sql(
        "SELECT date_trunc('month', obs_date)::DATE, count(*), count(DISTINCT city), "
        f"count(DISTINCT (city, obs_date)) FROM ({observations_sql.DATED_RECORDS}) "
        "WHERE city IS NOT NULL GROUP BY ALL"
    )
    assert_rows_equal(
        observations.approx_observation_coverage(spark, folder), expected.fetchall()
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    day = make_date(lit(2024), lit(5), (col("id") % 3 + 1).cast("int"))
    records_df = spark.range(300_000).select(
        (col("id") % 100_000).cast("string").alias("city"), day.alias("obs_date")
    )
    baseline = estimate_coverage(records_df).first()
    with_duplicates = estimate_coverage(
        records_df.union(records_df).repartition(7)
    ).first()
    assert (baseline.approx_cities, baseline.approx_city_days) == pytest.approx(
        (100_000, 300_000), rel=0.03
    )
    assert baseline[2:] == with_duplicates[2:]
