"""Operator unit tests with small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import nan
from unicodedata import normalize

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fairweather.days import Days
from fairweather.operators import advice, climate, feed, observations, series, snapshots
from fairweather.operators.cities import create_cities_df, suggest_aliases
from fairweather.sources.datasets import read_dataset
from tests.rows import BAD_WEATHER_DAY, make_reading, record
from tests.support import assert_rows_equal, create_df

NEW_YEAR = datetime(2024, 1, 1)


def july_date(day: int, year: int = 2024) -> date:
    return date(year, 7, day)


def timestamp_at_hour(hour_offset: int) -> datetime:
    return NEW_YEAR + timedelta(hours=hour_offset)


def make_city_days(spark, **patterns_by_city: str):
    """Build daily rows per city from a pattern string starting on 1 July.

    Each character is one day: ``g`` is good weather, ``b`` is bad weather and ``.`` is a missing reading.
    """
    rows = [
        make_reading(
            day, city, july_date(day), **(BAD_WEATHER_DAY if code == "b" else {})
        )
        for city, pattern in patterns_by_city.items()
        for day, code in enumerate(pattern, start=1)
        if code != "."
    ]
    return feed.city_days(create_df(spark, "daily_feed", rows))


def make_typed_records(spark, rows):
    return observations.parse_raw_records(create_df(spark, "raw_observations", rows))


def test_missing_values_are_imputed_from_deduplicated_records_across_years(spark):
    rows = [
        record(1, "Alba", july_date(1, 2023), "realtime", july_date(1), "10"),
        record(2, "Alba", july_date(2), "realtime", july_date(2), None),
        record(3, "Alba", july_date(2), "historical", july_date(9), "99"),
        record(4, "Alba", july_date(3), "realtime", july_date(3), "20"),
        record(5, "Bel", july_date(3), "realtime", july_date(3), "N/A"),
    ]
    cleaned_df = observations.clean_observations(
        make_typed_records(spark, rows), create_cities_df(spark, ["Alba", "Bel"])
    )
    assert_rows_equal(
        cleaned_df.select("record_id", "temperature", "n_filled", "score"),
        [
            (1, 10.0, 0, 60.0),
            (2, 15.0, 1, 68.0),
            (4, 20.0, 0, 76.0),
            (5, None, 0, 100.0),
        ],
    )
    scores_by_year_df = observations.monthly_scores(
        cleaned_df.filter("city = 'Alba'"), within=["obs_year"]
    )
    assert_rows_equal(
        scores_by_year_df.select("obs_year", "avg_score", "n_days"),
        [(2023, 60.0, 1), (2024, 72.0, 2)],
    )


def test_aliases_are_suggested_only_for_unmatched_spellings(spark):
    decomposed = normalize("NFD", "Écluse")
    names = [
        "ECLUSE ",
        "ECLUSE ",
        decomposed,
        "Écluse",
        "GROSSAU",
        "alba",
        "Nowhere",
        None,
    ]
    records_df = make_typed_records(spark, [{"ville": name} for name in names])
    cities_df = create_cities_df(
        spark, ["Écluse", "Écluse", "Großau", "Grossau", "Alba"]
    )
    assert_rows_equal(
        suggest_aliases(
            records_df, create_df(spark, "city_aliases", [("alba", "Alba")]), cities_df
        ),
        [
            ("ECLUSE ", "Écluse", 1, 2),
            (decomposed, "Écluse", 1, 1),
            ("GROSSAU", "Grossau", 2, 1),
        ],
    )


def test_records_are_recovered_from_csv_when_json_is_empty_malformed_or_missing(spark):
    # The malformed JSON is synthetic test data.
    json_by_run = {1: '[{"ville": "Intact"}]', 2: "[]", 3: '[{"ville": "Cu'}
    files = [
        (run_id, run_id, "realtime", july_date(1), "json", text)
        for run_id, text in json_by_run.items()
    ]
    files += [
        (10 + run_id, run_id, "realtime", july_date(1), "csv", f"ville\nRun {run_id}\n")
        for run_id in (1, 2, 3, 4)
    ]
    recovered_df = snapshots.recover_records_from_csv(
        create_df(spark, "snapshot_files", files)
    )
    assert_rows_equal(
        recovered_df.select("file_id", "city"),
        [(12, "Run 2"), (13, "Run 3"), (14, "Run 4")],
    )


def test_alert_streak_ends_on_good_or_missing_day(spark):
    streaks_df = advice.find_alert_streaks(make_city_days(spark, Alba="bbgb.b"))
    assert_rows_equal(
        streaks_df.select("start_date", "n_days"),
        [(july_date(1), 2), (july_date(4), 1), (july_date(6), 1)],
    )


def test_best_stay_requires_consecutive_days_and_breaks_ties_by_earliest_start(spark):
    city_days_df = make_city_days(spark, Alba="gg.ggbgg", Bel="bgggg", Cor="gg.gg")
    assert_rows_equal(
        advice.find_best_stays(city_days_df, n_days=3).select(
            "city", "start_date", "end_date", "avg_score", "worst_score"
        ),
        [
            ("Alba", july_date(4), july_date(6), 80.0, 40),
            ("Bel", july_date(2), july_date(4), 100.0, 100),
        ],
    )


def test_ranks_cities_by_week(spark):
    city_days_df = make_city_days(spark, Alba="bg.....b", Bel="gb.....g", Cor="gg")
    weekly_ranks_df = advice.rank_cities_by_period(
        city_days_df,
        create_cities_df(spark, ["Alba", "Bel"]),
        Days(first=july_date(2)),
        period="week",
    )
    assert_rows_equal(
        weekly_ranks_df.select("period_start", "rank", "city"),
        [
            (july_date(1), 1, "Alba"),
            (july_date(1), 2, "Bel"),
            (july_date(8), 1, "Bel"),
            (july_date(8), 2, "Alba"),
        ],
    )


def test_first_week_of_complete_hourly_series_has_169_rows(spark):
    hourly_df = create_df(
        spark,
        "hourly_series",
        [(1, "Alba", timestamp_at_hour(hour), 0.0) for hour in range(200)],
    )
    first_week_df = series.filter_first_n_days(series.with_hourly_features(hourly_df))
    assert_rows_equal(
        first_week_df.agg(count("*"), F.max("obs_time")),
        [(169, timestamp_at_hour(168))],
    )


def test_outages_include_hours_with_missing_values(spark):
    readings = [(0, 1.0), (0, 1.0), (1, nan), (3, 1.0), (4, 1.0), (6, 1.0), (9, None)]
    hourly_df = create_df(
        spark,
        "hourly_series",
        [(1, None, timestamp_at_hour(hour), value) for hour, value in readings],
    )
    assert_rows_equal(
        series.find_outages(series.with_hourly_features(hourly_df)),
        [
            (1, timestamp_at_hour(1), timestamp_at_hour(2), 2),
            (1, timestamp_at_hour(5), timestamp_at_hour(5), 1),
        ],
    )


def test_clamp_measures_is_idempotent(spark, awkward):
    clamped_df = climate.clamp_measures(read_dataset(spark, awkward, "monthly_climate"))
    assert_rows_equal(
        climate.clamp_measures(clamped_df), clamped_df.withColumn("n_clamped", lit(0))
    )
