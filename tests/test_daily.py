import json
from datetime import date

import pytest

from fairweather.operators import feed, quality
from fairweather.operators.cities import create_cities_df
from fairweather.plans import daily
from fairweather.plans.history import (
    get_history_table,
    refresh_history_totals,
    import_archive,
)
from tests.rows import BAD_WEATHER_DAY, make_reading
from tests.support import assert_rows_equal, create_df, corrupt_files, read_json_lines

RUN_DATE = date(2025, 1, 10)
BATCH_CSV = """city,date,temperature,humidity,precipitation,wind_speed,extracted_at
Écluse,2025-01-10,25,50,0,5,2025-01-10T06:00:00.000002
Écluse,2025-01-10,20,65,0.5,15,2025-01-10T06:00:00.000001
Écluse,2025-01-10,20,65,0.5,15,2025-01-10T06:00:00.000001
Écluse,2025-01-09,25,50,0,5,2025-01-10T06:00:01
Écluse,2025-01-08,-999,50,0,5,2025-01-10T06:00:02
Untracked,2025-01-10,25,50,0,5,2025-01-10T06:00:03
"""


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for timestamp in ("20250102_060000", "20250103_060000", "20250110_060000"):
        (raw_dir / f"weather_raw_{timestamp}.csv").write_bytes(BATCH_CSV.encode())
    return raw_dir


def test_run_merges_batch_and_publishes_recommendations_and_quality_report(
    spark, raw, tmp_path
):
    output_dir = tmp_path / "out"
    archive_df = create_df(
        spark,
        "feed_history",
        [make_reading(1, "Écluse", date(2025, 1, 9), **BAD_WEATHER_DAY)],
    )
    import_archive(archive_df, get_history_table(spark, f"{output_dir}/history"))

    result = daily.run_daily(
        spark,
        str(raw),
        str(output_dir),
        create_cities_df(spark, ["Écluse", "Silent"]),
        RUN_DATE,
    )

    assert_rows_equal(result.cleaning_audit, [(RUN_DATE, 6, 5, 4, 1, 0, 0, 0)])
    assert_rows_equal(
        result.city_status, [("Écluse", 2, 67.5, 95, 20.0, 95, "Excellente période")]
    )
    expected_status = {
        "avg_score": 67.5,
        "best_score": 95,
        "current_conditions": {"temperature": 20, "tourism_score": 95},
        "recommendation": "Excellente période",
    }
    assert json.loads(
        (output_dir / "tourism_recommendations_20250110.json").read_bytes()
    ) == {"Écluse": expected_status}
    [report] = read_json_lines(output_dir / "quality_report_20250110.json")
    assert (
        report["total_records"],
        report["cities_covered"],
        report["quality_issues"],
    ) == (3, 2, [])
    assert result.expired_batches == [f"{raw}/weather_raw_20250102_060000.csv"]
    assert len(list(raw.iterdir())) == 3


def test_retry_after_merge_is_idempotent(spark, raw, tmp_path, monkeypatch):
    args = (
        spark,
        str(raw),
        f"{tmp_path}/out",
        create_cities_df(spark, ["Écluse"]),
        RUN_DATE,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "publish_recommendations", lambda *_: 1 / 0)
        daily.run_daily(*args)
    history = get_history_table(spark, f"{tmp_path}/out/history")
    merged_rows = history.read().collect()
    daily.run_daily(*args)
    assert len(merged_rows) == 3
    assert_rows_equal(history.read(), merged_rows)


def test_run_reads_only_partitions_changed_since_last_run(spark, raw, tmp_path):
    history = get_history_table(spark, f"{tmp_path}/out/history")
    days = [date(2024, 5, 1), None, date(2024, 6, 1)]
    history_rows = [
        make_reading(n, "Écluse", day, **BAD_WEATHER_DAY) for n, day in enumerate(days)
    ]
    import_archive(create_df(spark, "feed_history", history_rows[:2]), history)
    refresh_history_totals(history)
    corrupt_files(tmp_path.glob("out/history/period=*/part-*"))
    import_archive(create_df(spark, "feed_history", history_rows[2:]), history)
    result = daily.run_daily(
        spark,
        str(raw),
        f"{tmp_path}/out",
        create_cities_df(spark, ["Écluse"]),
        RUN_DATE,
    )
    assert_rows_equal(
        result.city_status, [("Écluse", 5, 63.0, 100, 25.0, 100, "Excellente période")]
    )
    assert result.quality_report.first().total_records == 6


def test_missing_batch_fails_before_writing(spark, raw, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily.run_daily(
            spark,
            str(raw),
            f"{tmp_path}/out",
            create_cities_df(spark, []),
            date(2025, 1, 11),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("rows", "issues"),
    [
        ([("Alba", date(2025, 1, 8), 50)], []),
        (
            [("Alba", date(2025, 1, 7), 49.9)],
            ["Données pas assez récentes", "Score global faible"],
        ),
        ([], []),
    ],
)
def test_quality_issues_are_reported_and_logged_only_beyond_thresholds(
    spark, tmp_path, caplog, rows, issues
):
    report_df = quality.build_overall_report(
        create_df(spark, "city string, obs_date date, score double", rows), RUN_DATE
    )
    assert (
        daily.publish_quality_report(report_df, str(tmp_path), RUN_DATE).first().issues
        == issues
    )
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert [warning.split(": ")[1] for warning in warnings] == (
        ["; ".join(issues)] if issues else []
    )


def test_validation_bounds_are_inclusive(spark):
    temperatures = [-50, 60, 60.1, None, float("nan")]
    rows = [
        make_reading(n, "Alba", RUN_DATE, temperature=value)
        for n, value in enumerate(temperatures)
    ]
    assert_rows_equal(
        feed.clean(create_df(spark, "daily_feed", rows)).select("temperature"),
        [(-50.0,), (60.0,)],
    )
