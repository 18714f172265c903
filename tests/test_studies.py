from datetime import date, datetime

import pytest

from fairweather.operators import series
from fairweather.plans.studies import run_climate_study, run_series_analysis
from fairweather.queries import climate_sql, series_sql
from fairweather.sources.datasets import read_dataset
from fairweather.sources.files import deliver
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    failing,
    create_df,
    read_file_contents,
)


def run_analysis(spark, base_dir, **options):
    return run_series_analysis(
        spark,
        f"{base_dir}/hourly.csv",
        f"{base_dir}/daily.csv",
        f"{base_dir}/out",
        **options,
    )


def test_series_tables_match_sql_after_csv_round_trip(spark, awkward, tmp_path):
    deliver(
        {
            name: read_dataset(spark, awkward, f"{name}_series")
            for name in ("hourly", "daily")
        },
        str(tmp_path),
    )
    tables = run_analysis(spark, tmp_path, charts=True, multiline=True)
    connection = connect_duckdb(awkward)
    assert_matches_sql(
        tables["monthly_stats"], connection, series_sql.MONTHLY_TEMPERATURE_STATS
    )
    assert_matches_sql(
        tables["diurnal_profile"], connection, series_sql.DIURNAL_PROFILE
    )
    assert_matches_sql(tables["seasonal_stats"], connection, series_sql.SEASONAL_MEANS)
    assert_matches_sql(tables["first_week"], connection, series_sql.FIRST_WEEK)
    assert_matches_sql(tables["seasonal_boxes"], connection, series_sql.SEASONAL_BOXES)
    assert_matches_sql(
        tables["amplitude_by_daylight"], connection, series_sql.AMPLITUDE_BY_DAYLIGHT
    )


def test_files_without_city_column_are_treated_as_single_series(spark, tmp_path):
    (tmp_path / "hourly.csv").write_text(
        "temperature_2m,date\n1,2022-01-01 00:00:00\n3,2022-01-01 01:00:00\n"
    )
    (tmp_path / "daily.csv").write_text(
        "date,sunrise,sunset\n2022-02-16,0,36000\n2022-02-17,7200.0,0.0\n"
    )
    tables = run_analysis(spark, tmp_path)
    time_range = (datetime(2022, 1, 1), datetime(2022, 1, 1, 1))
    assert_rows_equal(
        tables["summary"], [("unnamed", 2, *time_range, 2.0, 1.0, 3.0, 2**0.5, 2)]
    )
    assert_rows_equal(tables["seasonal_stats"], [("unnamed", "Hiver", 2, 4.0)])


def test_statistics_are_skipped_when_required_columns_are_missing(spark, tmp_path):
    (tmp_path / "hourly.csv").write_text("date\n2022-01-01 00:00:00\n")
    with pytest.raises(FileNotFoundError):
        run_analysis(spark, tmp_path)
    (tmp_path / "daily.csv").write_text("date,sunrise\n2022-02-16,0\n")
    tables = run_analysis(spark, tmp_path, charts=True)
    assert list(tables) == ["summary"]
    assert "mean_temp" not in tables["summary"].columns


def build_city_summary(spark, hourly_rows, daily_rows):
    hourly_df = create_df(
        spark, "city string, obs_time timestamp_ntz, temperature_2m double", hourly_rows
    )
    daily_df = create_df(
        spark, "city string, obs_date date, temperature_2m_mean double", daily_rows
    )
    return series.summarize_by_city(
        series.with_hourly_features(hourly_df), series.with_daily_features(daily_df)
    )


def test_summary_plan_has_one_shuffle_and_no_join(spark, capsys):
    build_city_summary(
        spark, [("Alba", datetime(2022, 1, 1), 2)], [("Alba", date(2022, 1, 1), 3)]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_summary_includes_cities_from_either_series_and_uses_daily_rows_only_for_counts(
    spark,
):
    start = datetime(2022, 1, 1)
    day = date(2020, 1, 1)
    hourly_rows = [
        *[("Alba", start, 2)] * 2,
        ("Alba", None, 5),
        ("alba", None, float("nan")),
        (None, start, 9),
    ]
    daily_rows = [*[("Alba", day, 40)] * 2, ("", None, None), (None, day, 9)]
    null_stats = [None] * 6
    daily_only_row = ("", 0, *null_stats, 1)
    assert_rows_equal(
        build_city_summary(spark, hourly_rows, daily_rows),
        [
            ("Alba", 3, start, start, 3.0, 2.0, 5.0, 3**0.5, 2),
            ("alba", 1, *null_stats, 0),
            daily_only_row,
        ],
    )
    assert_rows_equal(
        build_city_summary(spark, [], daily_rows),
        [("Alba", 0, *null_stats, 2), daily_only_row],
    )
    assert build_city_summary(spark, [], []).isEmpty()


def test_summary_write_materializes_caches_without_extra_scan(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "hourly.csv").write_text("date,temperature_2m\n2022-01-01 00:00:00,1\n")
    (tmp_path / "daily.csv").write_text("date,temperature_2m_mean\n2022-01-01,1\n")

    def get_cached_rdd_ids():
        return {
            rdd_info.id()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def spy_deliver(tables, folder):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cache_counts.update(
            dict.fromkeys(tables, len(get_cached_rdd_ids() - initial_rdd_ids))
        )
        return deliver(tables, folder)

    initial_rdd_ids = get_cached_rdd_ids()
    cache_counts = {}
    monkeypatch.setattr("fairweather.plans.studies.deliver", spy_deliver)
    run_analysis(spark, tmp_path)
    assert cache_counts == {
        "summary": 0,
        "monthly_stats": 2,
        "diurnal_profile": 2,
        "seasonal_stats": 2,
    }


def test_duplicate_and_incomplete_readings_are_counted_with_empty_daily_series(
    spark, tmp_path
):
    lines = [
        "city,date,temperature_2m",
        *["Alba,2022-01-01 00:00:00,2"] * 2,
        "Alba,,NaN",
        ",2022-01-01 00:00:00,9",
    ]
    (tmp_path / "hourly.csv").write_text("\n".join(lines))
    (tmp_path / "daily.csv").write_text("city,date,temperature_2m_mean\n")
    tables = run_analysis(spark, tmp_path)
    start = datetime(2022, 1, 1)
    assert_rows_equal(
        tables["summary"], [("Alba", 3, start, start, 2.0, 2.0, 2.0, 0.0, 0)]
    )
    assert_rows_equal(tables["diurnal_profile"], [("Alba", 0, 2, 2.0, 0.0, 2.0, 2.0)])
    assert tables["seasonal_stats"].isEmpty()


def test_failure_before_or_after_summary_preserves_previous_output(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "hourly.csv").write_text("date,temperature_2m\n2022-01-01 00:00:00,1\n")
    (tmp_path / "daily.csv").write_text("station_id,date\n1,2022-01-01\n")
    run_analysis(spark, tmp_path)
    previous_output = read_file_contents(tmp_path / "out")
    # The malformed station_id is synthetic. The read must fail even though no statistic uses that column.
    (tmp_path / "daily.csv").write_text("station_id,date\none,2022-01-01\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_analysis(spark, tmp_path)
    (tmp_path / "daily.csv").write_text("station_id,date\n")
    monkeypatch.setattr("fairweather.operators.series.diurnal_profile", failing)
    with pytest.raises(Exception, match="planned failure"):
        run_analysis(spark, tmp_path)
    assert read_file_contents(tmp_path / "out") == previous_output


def test_climate_study_writes_all_tables(spark, awkward, tmp_path):
    tables = run_climate_study(
        read_dataset(spark, awkward, "monthly_climate"), str(tmp_path), charts=True
    )
    connection = connect_duckdb(awkward)
    assert {path.stem for path in tmp_path.iterdir()} == set(tables)
    assert_matches_sql(tables["overview"], connection, climate_sql.OVERVIEW)
    assert_matches_sql(tables["statistics"], connection, climate_sql.MEASURE_STATISTICS)
    assert_matches_sql(
        tables["category_counts"], connection, climate_sql.CATEGORY_COUNTS
    )
    assert_matches_sql(
        tables["temperature_boxes"], connection, climate_sql.CITY_BOX_PLOTS
    )
    breakdown = connection.sql(climate_sql.SCORE_BREAKDOWN)
    assert_rows_equal(
        tables["scored_months"].select(*breakdown.columns), breakdown.fetchall()
    )
