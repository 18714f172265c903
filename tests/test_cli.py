from datetime import date

import pyarrow.parquet as pq
import pytest

from fairweather.cli import COMMANDS, main
from tests.rows import BAD_WEATHER_DAY, make_current_response, make_reading, record
from tests.support import create_arrow_table, read_json_lines, read_part_lines

DAY = date(2025, 7, 1)
DATASETS = {
    "cities": [{"city_id": 1, "city_name": "Alba"}],
    "city_aliases": [("ALBA", "Alba")],
    "api_responses": [make_current_response(1, "ALBA", DAY)],
    "raw_observations": [record(1, "Alba", DAY, "realtime", DAY, "12.5")],
    "feed_history": [make_reading(1, "Alba", DAY)],
    "daily_feed": [make_reading(1, "Alba", DAY)],
    "daily_series": [],
    "traveler_profiles": [(1, "Alba", 1.0, 1.0, 1.0, 20, 26, [])],
    "monthly_climate": [(1, "Alba", 2024, 7, 25.0, 10.0, 5.0, 50.0, 25)],
    "dashboard_months": [
        ("Alba", 7, 25.0, 5.0, 10.0, 50.0),
        ("Bel", 7, 29.0, 0.0, 0.0, 50.0),
    ],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, replacing ``@`` with ``tmp_path``, and returns its stdout."""
    for name, rows in DATASETS.items():
        pq.write_table(create_arrow_table(name, rows), tmp_path / f"{name}.parquet")

    def run_command(command_line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"fairweather {command}" in capsys.readouterr().out


def test_stages_run_individually_from_persisted_output(run):
    assert "ok=1" in run("extract @ @/raw --sources realtime --day 2025-07-01")
    assert "cleaned=1" in run(
        "transform @/raw @/processed --data @ --aliases --since 2025-07-01"
    )
    run("load @/processed @/tables")
    assert "80.0" in run("best-months @/tables Alba --limit 1")
    run("refresh-scores @ @/tables")
    assert "64.0" in run("best-months @/tables Alba")
    run("refresh-scores @ @/tables --raw @/raw --aliases --day 2025-07-01")
    assert "80.0" in run("best-months @/tables Alba")
    run("load-scores @/raw @/processed @/tables --cities ALBA")
    assert "|80.0     |0     |" in run("best-months @/tables ALBA")


def test_load_facts_reads_from_history(run):
    run("import-history @ @/out")
    assert "accepted=1" in run(
        "load-facts @/out/history @/out/warehouse --data @ --day 2025-07-01"
    )
    run("archive-history @/out/history @/out/archive 2025-07-02")
    assert "accepted=0" in run("load-facts @/out/history @/out/warehouse --data @")


def test_dashboard_reads_published_table(run):
    run("publish-dashboard @ @/out")
    assert "|Juillet|96/100|" in run("dashboard @/out Alba")


def test_advise_includes_days_archived_in_same_run(run, tmp_path):
    run("import-history @ @/out")
    run(
        "advise @ @/out/history @/out/archive @/out --run-date 2025-07-02 --cutoff 2025-07-02"
    )
    assert (
        read_json_lines(tmp_path / "out/quality_report_20250702.json")[0][
            "total_records"
        ]
        == 1
    )


def test_published_guide_is_queryable_and_superseded_version_is_listed(run):
    run("publish-guides @ @/guides --name guides_by_command")
    assert "Excellente période" in run("guide @/guides Alba")
    assert run("superseded @/guides").endswith("/guides/v000000/period=undated\n")


def test_ask_cache_lists_cache_misses(run, tmp_path):
    run("cache @ @/cache")
    (tmp_path / "asked.csv").write_text(
        "request_kind,query_city,target_date\ncurrent,ALBA,\n"
    )
    run("ask-cache @/cache @/asked.csv @/out")
    assert read_part_lines(tmp_path / "out/to_fetch.csv")[1:] == ["current,ALBA,"]


def test_command_reports_missing_dataset(run):
    with pytest.raises(SystemExit, match="cities"):
        run("transform @/raw @/processed")


def test_dashboard_applies_traveler_preferences(run):
    default_output = run("dashboard @ Alba")
    assert "75.0" in default_output and "|Juillet|75/100|" in default_output
    custom_output = run(
        "dashboard @ Alba --temp-weight 0 --wind-weight 0 --compare Bel"
    )
    assert "50.0" in custom_output and "92.0" in custom_output


def test_dashboard_prints_all_requested_rows(run, tmp_path):
    names = [f"Town{number}" for number in range(30)]
    months = [
        (name, month, 25.0, 5.0, 10.0, 50.0) for name in names for month in range(1, 13)
    ]
    pq.write_table(
        create_arrow_table("dashboard_months", months),
        tmp_path / "dashboard_months.parquet",
    )
    output = run(f"dashboard @ Town0 --limit 12 --compare {' '.join(names)}")
    assert output.count("|best") == output.count("|worst") == 12
    assert all(f"|{name:6}|" in output for name in names)


def test_series_command_previews_monthly_statistics(run, tmp_path):
    (tmp_path / "hourly.csv").write_text(
        "date,temperature_2m\n2025-07-01T10:00:00,21.5\n"
    )
    (tmp_path / "daily.csv").write_text("date,temperature_2m_mean\n2025-07-01,20\n")
    assert "|Jul" in run("series @/hourly.csv @/daily.csv @/out")


def test_saving_query_preserves_other_files_in_directory(run, tmp_path):
    run("query category_counts @ --save @ --format json")
    assert read_json_lines(tmp_path / "category_counts.json") == [
        {"category": "Excellent", "n_rows": 1, "rank": 1}
    ]
    assert (tmp_path / "cities.parquet").exists()


def test_stream_stops_after_processing_available_data(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        create_arrow_table(
            "daily_feed", [make_reading(1, "Alba", DAY, **BAD_WEATHER_DAY)]
        ),
        tmp_path / "in/1.parquet",
    )
    assert "Up to date" in run("stream alerts @/in @/progress @/alerts")
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 1


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("export @ @/out", "observations.json"),
        ("replay @ @/out --until 2025-07-01", "period=2025-07-01"),
        ("audit @/raw @/out", "retention.csv"),
        ("forecast @ @/out --run-date 2025-07-01", "forecast_errors_20250701.csv"),
        ("notify @ @/out --min-score 90", "period=2025-07"),
        ("zones @ @/out", "cities_with_zones.parquet"),
        ("warehouse @ @/out --cities Alba Bel", "fact_weather"),
    ],
)
def test_jobs_write_to_given_output_path(run, tmp_path, line, written):
    run(line)
    assert (tmp_path / "out" / written).is_dir()
