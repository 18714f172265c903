"""Tests for reading collector snapshot files. All file contents, including the malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from fairweather.days import Days
from fairweather.operators import observations, snapshots
from fairweather.schemas import RECORD_FIELDS
from fairweather.sources.datasets import read_dataset
from fairweather.sources.snapshots import SnapshotStore
from tests.support import (
    assert_rows_equal,
    create_df,
    parse_csv_records,
    parse_snapshot_record,
)

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)
FILES = {
    "realtime/realtime_weather_20250701.json": '[{"ville": "Écluse", "temperature": "7"}, {"ville": ""}]',
    "realtime/north/realtime_weather_20250702_4_17.json": '[{"temperature": NaN, "ville": "Alba"}]',
    "realtime/realtime_weather_20250702_5_18.json": '[{"ville": "Cut"}, {"ville": "sho',
    "realtime/realtime_weather_20250702_6_19 + é.json": "",
    "realtime/realtime_weather_latest.json": '[{"ville": "Undated"}]',
    "historical/historical_weather_20250701.json": "[]",
    "historical/historical_weather_20250702.json": '[{"ville": "Bel", "temperature": 1.5}]',
    "realtime/realtime_weather_20250701.csv": 'ville,temperature\n"Bel, ""le Haut""",7,surplus\n\nShort\n',
    "realtime/realtime_weather_20250702 (1).csv": 'lat,temperature,ville\r\n1,"12,5", Alba \r\n',
    "historical/historical_weather_20250701.csv": "ville,temperature\n",
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return SnapshotStore(spark, str(root))


def test_json_records_include_file_id_and_index_and_skip_malformed_files(raw):
    records_df = snapshots.json_records(raw.files("json"))
    assert_rows_equal(
        records_df.select(
            "file_id",
            "record_index",
            "data_type",
            "snapshot_date",
            "city",
            "temperature",
        ),
        [
            (0, 0, "realtime", FIRST, "Écluse", 7.0),
            (0, 1, "realtime", FIRST, "", None),
            (17, 0, "realtime", SECOND, "Alba", None),
            (0, 0, "historical", SECOND, "Bel", 1.5),
        ],
    )


def test_files_can_be_filtered_by_source_and_date(raw):
    files_df = raw.files("json", ["realtime"], Days.only(SECOND))
    assert_rows_equal(files_df.select("collector_id", "file_id"), [(4, 17), (5, 18)])


def test_file_listing_is_pruned_to_requested_date(spark, raw, tmp_path):
    assert [
        path.rsplit("/")[-1]
        for path in raw.files("json", ["historical"], Days.only(FIRST)).inputFiles()
    ] == ["historical_weather_20250701.json"]
    # The second file is in the wrong date directory, so it would be picked up if that directory were listed.
    for day in (FIRST, SECOND):
        (tmp_path / f"{day}/realtime").mkdir(parents=True)
        (tmp_path / f"{day}/realtime/realtime_weather_20250701.json").write_text("[]")
    [input_file] = (
        SnapshotStore(spark, str(tmp_path)).files(days=Days.only(FIRST)).inputFiles()
    )
    assert "/2025-07-01/" in input_file


def test_audit_reports_zero_byte_file_as_malformed(raw):
    states_df = (
        snapshots.audit_json_files(raw.files(with_blank=True))
        .filter("data_type = 'realtime'")
        .select("file_id", "file_state")
    )
    assert_rows_equal(
        states_df, [(0, "ok"), (17, "ok"), (18, "malformed"), (19, "malformed")]
    )
    assert raw.files(with_blank=True).count() == raw.files().count() + 1


def test_missing_directory_is_treated_as_empty(spark, tmp_path):
    assert SnapshotStore(spark, f"{tmp_path}/missing").records().isEmpty()


def test_each_csv_file_is_parsed_with_its_own_header(raw):
    assert_rows_equal(
        snapshots.csv_records(raw.files("csv")).select("city", "temperature", "lat"),
        [('Bel, "le Haut"', 7.0, None), ("Short", None, None), (" Alba ", None, 1.0)],
    )


def test_falls_back_to_csv_only_for_runs_without_json_records(raw):
    recovered_df = raw.records(recover=True).exceptAll(raw.records())
    assert_rows_equal(
        recovered_df.select("snapshot_date", "city"), [(SECOND, " Alba ")]
    )


def test_csv_parsing_matches_standard_library_on_sample_files(spark, sample):
    files_df = read_dataset(spark, sample, "snapshot_files")
    assert_rows_equal(
        snapshots.csv_records(files_df).drop("record_index"),
        parse_csv_records(files_df.collect()),
    )


def test_json_parsing_matches_standard_library_on_edge_case_files(spark, awkward):
    def parse_json_array(text):
        try:
            document = json.loads(text)
        except ValueError:
            return []
        return (
            [item if isinstance(item, dict) else {} for item in document]
            if isinstance(document, list)
            else []
        )

    files_df = read_dataset(spark, awkward, "snapshot_files")
    expected = [
        (
            file.file_id,
            record_index,
            file.data_type,
            file.snapshot_date,
            *parse_snapshot_record(record),
        )
        for file in files_df.filter("file_format = 'json'").collect()
        for record_index, record in enumerate(parse_json_array(file.file_text))
    ]
    assert_rows_equal(snapshots.json_records(files_df), expected)


def test_snapshot_expires_when_eight_days_old(spark):
    rows = [(date(2025, 7, day),) for day in (2, 3, 11)]
    assert_rows_equal(
        snapshots.filter_retained(
            create_df(spark, "snapshot_date date", rows), date(2025, 7, 10)
        ),
        rows[1:],
    )


def test_union_sources_handles_empty_inputs_and_missing_columns(spark):
    historical_df = create_df(
        spark,
        "date string, ville string, humidite int",
        [("2025-07-01", "Alba", 50), ("?", "Bel", 1)],
    )
    realtime_df = create_df(
        spark,
        "ville string, date string, temperature string",
        [("Cor", "2025-07-02", " 7 ")],
    )
    records_df = observations.union_sources(historical_df, realtime_df)
    assert set(RECORD_FIELDS.values()) < set(records_df.columns)
    assert_rows_equal(
        observations.filter_valid_dates(records_df).select(
            "data_type", "city", "obs_date", "temperature", "humidity"
        ),
        [
            ("historical", "Alba", FIRST, None, 50.0),
            ("realtime", "Cor", SECOND, 7.0, None),
        ],
    )
    assert_rows_equal(
        observations.filter_invalid_dates(records_df).select("city"), [("Bel",)]
    )
    assert (
        observations.union_sources(historical_df.limit(0).select(), realtime_df).count()
        == 1
    )
