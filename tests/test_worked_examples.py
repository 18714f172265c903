"""Check queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest

from fairweather.queries.catalog import QUERIES
from tests.rows import (
    BAD_WEATHER_DAY,
    make_geocode_response,
    make_historical_response,
    make_reading,
    make_unauthorized_response,
)
from tests.support import create_arrow_table, assert_rows_equal

RUN_DAY = date(2024, 3, 1)
DATASETS = {
    "cities": [
        (2, "Alba", "XB", 9.0, 9.0, None, None),
        (1, "Alba", "XA", 1.5, 2.5, None, None),
        (3, "Silent", None, None, None, None, None),
    ],
    # Measures: temperature, rain, wind, humidity, sunny days. Inline comments show the points for each, except humidity.
    "monthly_climate": [
        (1, "Alba", 2021, 7, 25.0, 30.0, 15.0, 50.0, 22),  # 30 + 25 + 20 + 25 = 100
        (2, "Alba", 2023, 7, 19.0, 50.0, 25.0, 50.0, 18),  # 25 + 20 + 15 + 20 = 80
        (3, "Alba", 2023, 12, 5.0, 130.0, 40.0, 50.0, 10),  # 5 + 5 + 5 + 10 = 25
        (4, "Straße", 2023, 7, 16.0, 10.0, 30.0, 50.0, 14),  # 20 + 25 + 10 + 15 = 70
        (5, "Blank", 2023, 13, None, nan, None, None, None),  # 5 + 5 + 5 + 5 = 20
    ],
    "daily_feed": [
        make_reading(1, "Alba", date(2024, 12, 26)),
        make_reading(2, "Alba", date(2024, 12, 26), temperature=0.0),
        make_reading(3, "Alba", date(2024, 12, 29), **BAD_WEATHER_DAY),
        make_reading(4, "Alba", date(2024, 12, 31), humidity=255.0),
        make_reading(5, "Straße", date(2024, 12, 31)),
    ],
    "feed_history": [
        make_reading(1, "Alba", date(2024, 6, 2)),
        make_reading(2, "Alba", date(2024, 6, 1), precipitation=9.0),
    ],
    "daily_series": [
        {"obs_date": day} for day in (date(2024, 3, 2), None, date(2024, 2, 29))
    ],
    "api_responses": [
        make_geocode_response(1, "Alba", RUN_DAY),
        make_historical_response(2, "Alba", RUN_DAY, 2),
        make_unauthorized_response(3, "Alba", RUN_DAY),
    ],
    "dashboard_months": [
        ("Alba", 7, 25.0, 2.0, 10.0, 50.0),
        ("Alba", 8, 31.0, -1.0, 0.0, 50.0),
        ("Bel", 1, -30.0, 5.0, 20.0, 50.0),
        ("Bel", 7, 22.0, 2.0, 10.0, 50.0),
    ],
    "traveler_profiles": [
        (1, "Alba", 0.2, 0.2, 0.0, 20, 26, ["Bel", "Alba"]),
        (2, "Nowhere", 1.0, 1.0, 1.0, 20, 26, ["Bel"]),
    ],
}
NULL_MONTHS = [None] * 12

# Query name -> (filter condition applied to the result, expected rows).
EXPECTED = {
    "dim_date": (
        "true",
        [
            (20240229, date(2024, 2, 29), 2024, 2, "February", 1, "Hiver", False, 3),
            (20240301, date(2024, 3, 1), 2024, 3, "March", 1, "Printemps", False, 4),
            (20240302, date(2024, 3, 2), 2024, 3, "March", 1, "Printemps", True, 5),
        ],
    ),
    "backfill_plan": (
        "fetched OR days_back NOT BETWEEN 2 AND 29",
        [
            ("Alba", RUN_DAY, 1, date(2024, 2, 29), 1.5, 2.5, False),
            ("Alba", RUN_DAY, 2, date(2024, 2, 28), 1.5, 2.5, True),
            ("Alba", RUN_DAY, 30, date(2024, 1, 31), 1.5, 2.5, False),
        ],
    ),
    "current_against_normal": (
        "true",
        [
            ("Alba", date(2024, 12, 26), 25.0, 1, 5.0, 20.0),
            ("Alba", date(2024, 12, 29), 2.0, 1, 5.0, -3.0),
            ("Straße", date(2024, 12, 31), 25.0, 0, None, None),
        ],
    ),
    "seasonal_trend": (
        "true",
        [
            ("Alba", "Été", 2021, 1, 100.0, None, None),
            ("Alba", "Été", 2023, 1, 80.0, 2021, -20.0),
            ("Alba", "Hiver", 2023, 1, 25.0, None, None),
            ("Straße", "Été", 2023, 1, 70.0, None, None),
        ],
    ),
    "backtest_best_months": ("true", [("Alba", 2023, "7", 1, 80.0, 25.0)]),
    "publish_dashboard_table": (
        "true",
        [("Alba", 6, 25.0, 4.5, 5.0, 50.0, 2), ("Alba", 12, 13.5, 10.0, 32.5, 72.5, 2)],
    ),
    "recommendation_text": (
        "true",
        [
            (
                "Alba",
                "ALBA",
                "68.3/100",
                "July : 90.0/100; December : 25.0/100",
                "December : 25.0/100; July : 90.0/100",
            ),
            ("Straße", "STRASSE", "70.0/100", "July : 70.0/100", "July : 70.0/100"),
            ("Blank", "BLANK", "20.0/100", "", ""),
        ],
    ),
    "personal_trip_shortlist": (
        "true",
        [
            (1, 1, "Alba", 7, (100 + 80) / 2),
            (1, 2, "Bel", 7, (100 + 80) / 2),
            (1, 3, "Alba", 8, (60 + 100) / 2),
            (2, 1, "Bel", 7, (100 + 80 + 70) / 3),
            (2, 2, "Bel", 1, (0 + 50 + 40) / 3),
        ],
    ),
    "city_quality_report": (
        "true",
        [
            (
                "Alba",
                2,
                date(2024, 12, 26),
                date(2024, 12, 29),
                2,
                70.0,
                3,
                True,
                False,
            ),
            ("Silent", 0, None, None, None, None, None, True, False),
        ],
    ),
    "current_conditions_map": (
        "true",
        [
            (
                "Alba",
                "XA",
                1.5,
                2.5,
                date(2024, 6, 1),
                25.0,
                50.0,
                9.0,
                5.0,
                85,
                "Excellente période",
            )
        ],
    ),
    # Weights 0.4, 0.35 and 0.25 applied to the component scores of the unclamped measures: (100, 80, 70), (70, 110, 100) and (0, 50, 40).
    "city_comparison_chart": (
        "true",
        [
            (1, "Alba", 7, "Juillet", 85.5),
            (1, "Alba", 8, "Août", 91.5),
            (1, "Bel", 1, "Janvier", 27.5),
            (1, "Bel", 7, "Juillet", 85.5),
        ],
    ),
    "best_destinations_by_month": (
        "true",
        [(7, 1, "Alba", 90.0, 2), (7, 2, "Straße", 70.0, 1), (12, 1, "Alba", 25.0, 1)],
    ),
    "score_pivot": (
        "true",
        [
            ("Alba", *NULL_MONTHS[:6], 90.0, *NULL_MONTHS[7:11], 25.0),
            ("Straße", *NULL_MONTHS[:6], 70.0, *NULL_MONTHS[7:]),
        ],
    ),
    "month_climatology": (
        "n_rows > 0 OR obs_month = 1",
        [
            (1, "January", 0, None, None, None, "darkgreen"),
            (7, "July", 3, 250 / 3, 20.0, 30.0, "darkgreen"),
            (12, "December", 1, 25.0, 5.0, 130.0, "red"),
        ],
    ),
    "criteria_radar": (
        "true",
        [
            ("Alba", 3, 200 / 3, 200 / 3, 200 / 3, 220 / 3),
            ("Straße", 1, 200 / 3, 100.0, 50.0, 60.0),
            ("Blank", 1, 50 / 3, 20.0, 25.0, 20.0),
        ],
    ),
    "city_rain_ranking": (
        "true",
        [("Straße", 1, 10.0, 1), ("Alba", 3, 70.0, 2), ("Blank", 0, None, 3)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    for name, rows in DATASETS.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, folder, name):
    condition, expected = EXPECTED[name]
    assert_rows_equal(QUERIES[name](spark, folder).filter(condition), expected)
