from datetime import date

import pytest

from fairweather.plans.morning import STAGES, DataQualityError, MorningPipeline
from tests.rows import (
    make_current_response,
    make_geocode_response,
    make_historical_response,
    make_unauthorized_response,
)
from tests.support import assert_rows_equal, create_df, read_json_lines, read_part_lines

OLD_DAY = date(2025, 7, 1)
RUN_DATE = date(2025, 7, 9)
NEXT_DAY = date(2025, 7, 10)
RESPONSES = [
    make_geocode_response(1, "Alba", OLD_DAY),
    make_historical_response(2, "Alba", OLD_DAY, days_back=1, temperature=2.5),
    make_unauthorized_response(3, "Alba", OLD_DAY),
    make_current_response(4, "Alba", RUN_DATE),
    make_current_response(5, "Alba", RUN_DATE, temperature=-999),
    make_current_response(6, "Alba", NEXT_DAY, temperature=12.5),
]


@pytest.fixture
def cities(spark):
    return create_df(
        spark, "cities", [{"city_id": 1, "city_name": "Alba", "country": "XA"}]
    )


def fail(_run):
    raise ConnectionError("planned failure")


def test_pipeline_resumes_from_failed_stage_and_next_run_is_incremental(
    spark, cities, tmp_path, monkeypatch
):
    responses_df = create_df(spark, "api_responses", RESPONSES)
    pipeline = MorningPipeline(
        responses_df, cities, str(tmp_path), RUN_DATE, since=OLD_DAY
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MorningPipeline, "load", fail)
        pipeline.run()
    with monkeypatch.context() as resume_patch:
        for stage in STAGES[: STAGES.index("load")]:
            resume_patch.setattr(MorningPipeline, stage, fail)
        recommendations_df = pipeline.run()

    june_row = ("Alba", 2, 6, 48.0, 1, "June", "Période à éviter")
    assert_rows_equal(
        recommendations_df,
        [("Alba", 1, 7, 80.0, 1, "July", "Excellente période"), june_row],
    )
    assert_rows_equal(
        pipeline.warehouse.read().select("full_date", "score"),
        [(date(2025, 6, 30), 48), (RUN_DATE, 80)],
    )
    [report] = read_json_lines(pipeline.path("reports/quality_report_20250709.json"))
    assert (report["total_records"], report["data_freshness"]) == (2, 0)
    assert "XA,2025,Été,1,2,64.0,1,Alba" in read_part_lines(
        pipeline.path("reports/season_report.csv")
    )
    assert "2025-07-01,historical,2,1,1,0,0" in read_part_lines(
        pipeline.path("reports/service_health.csv")
    )
    expired_df = spark.read.csv(
        pipeline.path("reports/expired_snapshots.csv"), header=True
    )
    assert_rows_equal(
        expired_df.select("data_type", "age_days"), [("historical", "8")] * 2
    )

    next_pipeline = MorningPipeline(responses_df, cities, str(tmp_path), NEXT_DAY)
    assert_rows_equal(
        next_pipeline.run(),
        [("Alba", 1, 7, 72.0, 2, "July", "Bonne période"), june_row],
    )
    assert next_pipeline.warehouse.read().count() == 3


def test_daily_runs_match_single_catch_up_run(spark, cities, tmp_path):
    last_year = date(2024, 7, 9)
    responses = [
        # This null can only be imputed a year later, and the imputed value changes again the next day.
        make_current_response(1, "Alba", last_year, temperature=None),
        make_geocode_response(2, "Alba", RUN_DATE),
        make_historical_response(3, "Alba", RUN_DATE, days_back=1, temperature=30.0),
        make_current_response(4, "Alba", RUN_DATE, temperature=2.5),
        make_geocode_response(5, "Alba", NEXT_DAY),
        # Response 6 corrects a stored observation. Response 7 is dropped because the realtime record takes precedence.
        make_historical_response(6, "Alba", NEXT_DAY, days_back=2, temperature=4.5),
        make_historical_response(7, "Alba", NEXT_DAY, days_back=1, temperature=40.0),
        make_current_response(8, "Alba", NEXT_DAY, temperature=None),
    ]
    responses_df = create_df(spark, "api_responses", responses)
    daily_pipelines = [
        MorningPipeline(responses_df, cities, f"{tmp_path}/daily", day)
        for day in (last_year, RUN_DATE, NEXT_DAY)
    ]
    catch_up_pipeline = MorningPipeline(
        responses_df, cities, f"{tmp_path}/at_once", NEXT_DAY, since=last_year
    )
    expected_rows = [
        (last_year, 3.5, 50),
        (date(2025, 7, 8), 4.5, 51),
        (RUN_DATE, 2.5, 48),
        (NEXT_DAY, 3.5, 50),
    ]
    for pipelines in (daily_pipelines, [catch_up_pipeline]):
        for pipeline in pipelines:
            recommendations_df = pipeline.run()
        assert_rows_equal(
            recommendations_df, [("Alba", 1, 7, 49.6, 4, "July", "Période à éviter")]
        )
        assert_rows_equal(
            pipeline.tables.observations.read().select("obs_date", "temperature"),
            [row[:2] for row in expected_rows],
        )
        assert_rows_equal(
            pipeline.warehouse.read().selectExpr(
                "full_date", "double(temperature_avg)", "score"
            ),
            expected_rows,
        )


def test_pipeline_reads_only_current_month_partition_when_no_values_are_missing(
    spark, cities, tmp_path
):
    days = (date(2024, 7, 1), date(2025, 6, 1), RUN_DATE)
    responses_df = create_df(
        spark,
        "api_responses",
        [
            make_current_response(n, "Alba", day, pressure=1000)
            for n, day in enumerate(days)
        ],
    )
    MorningPipeline(responses_df, cities, str(tmp_path), days[1], since=days[0]).run()
    for table in ("archive/winners", "tables/weather_clean", "warehouse/fact_weather"):
        existing_part_files = list(tmp_path.glob(f"{table}/**/period=*/part-*"))
        assert len(existing_part_files) == 2
        for part_file in existing_part_files:
            part_file.write_text("made unreadable for this test")
    pipeline = MorningPipeline(responses_df, cities, str(tmp_path), RUN_DATE)
    assert_rows_equal(pipeline.run().select("obs_month", "n_days"), [(6, 1), (7, 2)])
    assert (
        read_json_lines(pipeline.path("reports/quality_report_20250709.json"))[0][
            "total_records"
        ]
        == 3
    )


def test_pipeline_aborts_before_load_when_rejection_threshold_is_exceeded(
    spark, cities, tmp_path
):
    responses_df = create_df(spark, "api_responses", RESPONSES)
    pipeline = MorningPipeline(
        responses_df,
        cities,
        str(tmp_path),
        RUN_DATE,
        since=OLD_DAY,
        max_rejected_share=0.25,
    )
    with pytest.raises(DataQualityError, match="1 of 3"):
        pipeline.run()
    assert not pipeline.tables.observations.exists()
