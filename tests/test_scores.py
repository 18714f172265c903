from math import nan

import pytest
from pyspark.sql.functions import lit

from fairweather.functions.bands import CLIMATE_SCALE, DAILY_SCALE, banded_score
from fairweather.functions.comfort import comfort_score
from fairweather.functions.labels import (
    score_category,
    score_color,
    score_text,
    travel_advice,
)
from fairweather.functions.preference import Preferences, preference_score
from fairweather.operators.observations import with_comfort_score
from tests.support import evaluate_column_function, create_df

THREE_DOUBLES_SCHEMA = "a double, b double, c double"


def check(spark, column_fn, schema, cases):
    assert evaluate_column_function(spark, column_fn, schema, cases) == pytest.approx(
        list(cases.values())
    )


def test_comfort_score_ranges_from_0_to_80_for_complete_rows(spark):
    check(
        spark,
        comfort_score,
        THREE_DOUBLES_SCHEMA,
        {(22.5, 50, 0): 80, (-30, 100, 20): 0, (19.19, 87, 1.54): 56.824},
    )


def test_comfort_score_is_100_for_null_temperature_or_humidity_unless_strict(spark):
    cases = {
        (None, 50, 0): 100,
        (22.5, None, 0): 100,
        (22.5, 50, None): 60,
        (22.5, 50, 0): 80,
    }
    check(spark, comfort_score, THREE_DOUBLES_SCHEMA, cases)
    strict_scores = evaluate_column_function(
        spark,
        lambda *measures: comfort_score(*measures, strict=True),
        THREE_DOUBLES_SCHEMA,
        cases,
    )
    assert strict_scores == [None, None, None, 80]


def test_missing_measure_column_defaults_to_zero(spark):
    assert (
        with_comfort_score(create_df(spark, "temperature double", [(22.5,)]))
        .first()
        .score
        == 60
    )


@pytest.mark.parametrize(
    ("criterion", "cases"),
    [
        (
            CLIMATE_SCALE["temp"],
            {9.9: 5, 10: 15, 14.9: 15, 15: 20, 17.9: 20, 18: 25, 21.9: 25, 22: 30},
        ),
        (
            CLIMATE_SCALE["temp"],
            {28: 30, 28.1: 25, 32: 25, 32.1: 20, 35: 20, 35.1: 15, 38: 15, 38.1: 5},
        ),
        (
            CLIMATE_SCALE["rain"],
            {
                -1: 25,
                30: 25,
                30.1: 20,
                50: 20,
                50.1: 15,
                80: 15,
                81: 10,
                120: 10,
                121: 5,
            },
        ),
        (CLIMATE_SCALE["wind"], {15: 20, 15.1: 15, 25: 15, 25.1: 10, 35: 10, 35.1: 5}),
        (
            CLIMATE_SCALE["sun"],
            {22: 25, 21: 20, 18: 20, 17: 15, 14: 15, 13: 10, 10: 10, 9: 5},
        ),
        (DAILY_SCALE["temp"], {14.9: 10, 15: 20, 17.9: 20, 18: 25, 21.9: 25, 22: 30}),
        (DAILY_SCALE["temp"], {28: 30, 28.1: 25, 32: 25, 32.1: 20, 35: 20, 35.1: 10}),
        (DAILY_SCALE["rain"], {1: 25, 1.1: 20, 5: 20, 5.1: 10}),
        (DAILY_SCALE["wind"], {15: 20, 15.1: 15, 25: 15, 25.1: 10}),
        (
            DAILY_SCALE["humidity"],
            {29: 10, 30: 20, 39: 20, 40: 25, 70: 25, 71: 20, 80: 20, 81: 10},
        ),
    ],
)
def test_band_bounds_are_inclusive_and_missing_values_get_minimum_points(
    spark, criterion, cases
):
    cases = {**cases, None: criterion.otherwise, nan: criterion.otherwise}
    check(spark, lambda _: criterion.points(), f"{criterion.measure} double", cases)


@pytest.mark.parametrize(
    ("scale", "cases"),
    [
        (
            CLIMATE_SCALE,
            {
                (22, 30, 15, 22): 100,
                (28.1, 30.1, 15.1, 21): 80,
                (None, None, None, None): 20,
            },
        ),
        (DAILY_SCALE, {(20, 0.5, 15, 65): 95, (36, 6, 26, 81): 40}),
    ],
)
def test_banded_score_sums_criterion_points(spark, scale, cases):
    schema = ", ".join(f"{criterion.measure} double" for criterion in scale.values())
    check(spark, lambda *_: banded_score(scale), schema, cases)


def test_default_preference_score(spark):
    cases = {
        (28, 0, 0): 100,
        (29, 0, 0): 92,
        (25, 5, 10): 75,
        (None, None, 0): 25,
        (25, -1, 0): 103.5,
    }
    check(spark, preference_score, THREE_DOUBLES_SCHEMA, cases)


@pytest.mark.parametrize(
    ("wishes", "score"),
    [
        (Preferences(0.2, 0.1, 0.1, 10, 14), 65),
        (Preferences(1, 0.5, 0.5, 10, 14), 65),
        (Preferences(0, 0, 0), 0),
    ],
)
def test_preference_weights_are_normalized(spark, wishes, score):
    check(
        spark,
        lambda *measures: preference_score(*measures, wishes),
        THREE_DOUBLES_SCHEMA,
        {(18, 5, 10): score},
    )


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            score_category,
            {80: "Excellent", 79.9: "Très bon", 65: "Très bon", 50: "Bon", 35: "Moyen"},
        ),
        (score_category, {34.9: "Mauvais", None: "Mauvais", nan: "Mauvais"}),
        (
            travel_advice,
            {80: "Excellente période", 65: "Bonne période", 50: "Période acceptable"},
        ),
        (travel_advice, {49.9: "Période à éviter", None: "Période à éviter"}),
        (
            score_color,
            {
                59.9: "red",
                60: "orange",
                70: "lightgreen",
                80: "darkgreen",
                None: "darkgreen",
            },
        ),
        (
            score_text,
            {81: "81.0/100", 72.25: "72.2/100", 72.35: "72.4/100", None: None},
        ),
    ],
)
def test_score_labels(spark, label, cases):
    assert evaluate_column_function(spark, label, "score double", cases) == list(
        cases.values()
    )


def test_preference_score_reads_preferences_from_columns(spark):
    schema = "temp_weight double, rain_weight double, wind_weight double, temp_low int, temp_high int"
    profiles_df = create_df(spark, schema, [(1, 0, 0, 10, 15), (0, 1, 1, 10, 15)])
    score_col = preference_score(
        lit(20.0), lit(2.0), lit(10.0), Preferences.from_columns()
    )
    assert [row[0] for row in profiles_df.select(score_col).collect()] == [62.5, 75]
