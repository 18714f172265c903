import json
import shutil
from datetime import date

import pytest

from fairweather.days import Days
from fairweather.operators import responses
from fairweather.operators.cities import create_cities_df
from fairweather.operators.observations import parse_raw_records
from fairweather.plans import transform
from fairweather.plans.etl import run_etl
from fairweather.plans.extract import CallCounts, run_extract
from fairweather.plans.load import WeatherTables, refresh_scores, get_score_table
from fairweather.sources.snapshots import SnapshotStore
from fairweather.sources.tables import DuplicateKeyError, Table
from tests.rows import (
    make_current_response,
    make_geocode_response,
    make_historical_response,
    record,
    make_unauthorized_response,
    make_response,
)
from tests.support import (
    assert_rows_equal,
    failing,
    create_df,
    read_json_lines,
    read_part_lines,
)

FIRST = date(2025, 7, 1)
SECOND = date(2025, 7, 2)
SUMMER_DAY = date(2025, 7, 18)
CAPITALS = ["Paris", "London", "Tokyo", "New York", "Berlin"]

# One day of readings for five cities: (name, country, temperature, humidity, pressure, wind speed).
SUMMER_READINGS = [
    ("Paris", "FR", 19.19, 87, 1014, 1.54),
    ("Londres", "GB", 18.55, 88, 1014, 3.09),
    ("Préfecture de Tokyo", "JP", 31.59, 60, 1016, 8.23),
    ("New York", "US", 28.33, 55, 1012, 8.94),
    ("Berlin", "DE", 16.82, 96, 1013, 2.68),
]


@pytest.fixture(scope="module")
def summer(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("summer")
    fields = ("ville", "pays", "temperature", "humidite", "pression", "vent_vitesse")
    records = [
        dict(zip(fields, values, strict=True), date="2025-07-18")
        for values in SUMMER_READINGS
    ]
    for source, content in {
        "historical": [{"ville": "Paris", "date": "hier"}],
        "realtime": records,
    }.items():
        (root / source).mkdir()
        (root / source / f"{source}_weather_20250718.json").write_text(
            json.dumps(content, indent=2)
        )
    return SnapshotStore(spark, str(root))


@pytest.fixture(scope="module")
def processed(spark, summer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("processed"))
    counts = transform.run_transform(
        summer, create_cities_df(spark, CAPITALS), output_dir, Days.only(SUMMER_DAY)
    )
    assert counts == transform.TransformCounts(cleaned=3, set_aside=1)
    return output_dir


@pytest.fixture
def landed(spark):
    rows = [
        make_geocode_response(1, "Alba", FIRST),
        make_historical_response(2, "Alba", FIRST, days_back=1, temperature=12.5),
        make_historical_response(3, "Alba", FIRST, days_back=5, temperature=12.5),
        make_historical_response(4, "Unlocated", FIRST, days_back=1),
        make_unauthorized_response(5, "Alba", FIRST),
        make_response(6, "current", "Alba", FIRST, {}, status_code=500),
        make_current_response(7, "Alba", FIRST),
        make_current_response(7, "Alba", FIRST),
        make_current_response(8, "Alba", SECOND),
    ]
    return create_df(spark, "api_responses", rows)


def test_extract_counts_calls_and_writes_both_formats(spark, landed, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert run_extract(landed, store, days_back=3) == CallCounts(
        ok=6, subscription_required=1, error=1
    )
    assert_rows_equal(
        store.records().select("response_id", "lat"), [(2, 1.5), (7, None), (8, None)]
    )
    assert read_part_lines(
        tmp_path / "extracted/historical/csv/snapshot_date=2025-07-01"
    ) == [
        "response_id,ville,pays,date,heure,temperature,humidite,pression,vent_vitesse,description,lat,lon",
        "2,Alba,XA,2025-06-30,12:00:00,12.5,50.0,,0.0,,1.5,2.5",
    ]


def test_extract_rerun_overwrites_only_selected_partition(spark, landed, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    run_extract(landed, store, ["realtime"])
    new_responses_df = create_df(
        spark,
        "api_responses",
        [
            make_current_response(9, "Bel", FIRST),
            make_current_response(10, "Bel", SECOND),
        ],
    )
    run_extract(new_responses_df, store, ["realtime"], Days.only(SECOND))
    assert_rows_equal(store.extracted("realtime").select("response_id"), [(7,), (10,)])
    assert_rows_equal(
        store.extracted("realtime", Days.only(FIRST)).select("response_id"), [(7,)]
    )


def test_extract_rerun_without_records_clears_partition(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    backfill_rows = [
        make_geocode_response(1, "Alba", FIRST),
        make_historical_response(2, "Alba", FIRST, days_back=5),
    ]
    run_extract(
        create_df(
            spark,
            "api_responses",
            [
                *backfill_rows,
                make_current_response(3, "Alba", FIRST),
                make_current_response(4, "Alba", SECOND),
            ],
        ),
        store,
    )
    run_extract(create_df(spark, "api_responses", backfill_rows), store, days_back=3)
    assert_rows_equal(store.records().select("response_id"), [(3,), (4,)])
    run_extract(create_df(spark, "api_responses", []), store, days=Days.only(SECOND))
    assert_rows_equal(store.records().select("response_id"), [(3,)])
    assert (
        len(
            read_part_lines(
                tmp_path / "extracted/realtime/csv/snapshot_date=2025-07-02"
            )
        )
        == 1
    )


def test_response_parsing_uses_only_first_array_element(spark):
    rows = [
        make_geocode_response(1, "Alba", SECOND),
        make_response(
            2,
            "historical",
            "Alba",
            SECOND,
            {"data": [{"dt": 1, "temp": 3}, 7]},
            target_date=FIRST,
        ),
        make_response(
            3,
            "current",
            "Alba",
            SECOND,
            {"name": "Alba", "weather": [{"description": "d"}, 5]},
        ),
    ]
    parsed_df = responses.parse_responses(create_df(spark, "api_responses", rows))
    assert_rows_equal(
        responses.extract_historical_records(parsed_df).select(
            "time_of_day", "temperature"
        ),
        [("00:00:01", 3.0)],
    )
    assert_rows_equal(
        responses.extract_realtime_records(parsed_df).select("description"), [("d",)]
    )
    assert_rows_equal(
        responses.backfill_plan(parsed_df, days_back=1).select("fetched"), [(True,)]
    )


def test_response_with_trailing_content_is_classified_as_error(spark):
    bodies = [
        '{"name":"A"},"x":1',
        '{"name":"A"},"ended":true} junk',
        '{"name":"A"},"document":{"name":"B"}',
    ]
    rows = [
        make_current_response(n, "Alba", FIRST) | {"body": body}
        for n, body in enumerate(bodies)
    ]
    assert_rows_equal(
        responses.parse_responses(create_df(spark, "api_responses", rows)).select(
            "outcome"
        ),
        [("error",)] * 3,
    )


def test_response_parsing_tolerates_nan_and_duplicate_keys_and_nulls_quoted_numbers(
    spark,
):
    main_fields = [
        '"temp": NaN, "humidity": 50',
        '"humidity": 1, "humidity": 5e1',
        '"temp": "7", "humidity": 50.0',
    ]
    bodies = [f' {{"name": "A", "main": {{{main}}}}}\n' for main in main_fields]
    rows = [
        make_current_response(n, "A", FIRST) | {"body": body}
        for n, body in enumerate(bodies)
    ]
    records_df = responses.extract_realtime_records(
        responses.parse_responses(create_df(spark, "api_responses", rows))
    )
    assert_rows_equal(records_df.select("temperature", "humidity"), [(None, 50.0)] * 3)


def test_transform_scores_tracked_cities_and_drops_localized_names(spark, processed):
    scores = dict(
        transform.read_cleaned(spark, processed).select("city", "score").collect()
    )
    assert scores == {"Paris": 56.824, "New York": 50.79200000000001, "Berlin": 47.152}
    assert_rows_equal(
        transform.read_scores(spark, processed),
        [
            ("Berlin", 7, 16.8, 96.0, 2.7, 47.2, 1),
            ("New York", 7, 28.3, 55.0, 8.9, 50.8, 1),
            ("Paris", 7, 19.2, 87.0, 1.5, 56.8, 1),
        ],
    )
    assert {
        row["date"] for row in read_json_lines(f"{processed}/weather_cleaned.json")
    } == {1752796800000}
    assert {
        row["nb_jours"] for row in read_json_lines(f"{processed}/weather_scores.json")
    } == {1}


def test_transform_resolves_localized_names_with_aliases(spark, summer, tmp_path):
    aliases_df = create_df(
        spark, "city_aliases", [("Londres", "London"), ("Paris", "Berlin")]
    )
    transform.run_transform(
        summer, create_cities_df(spark, CAPITALS), str(tmp_path), aliases=aliases_df
    )
    city_names = {
        row.city for row in transform.read_scores(spark, str(tmp_path)).collect()
    }
    assert city_names == {"Paris", "London", "New York", "Berlin"}


def test_transform_without_snapshots_preserves_previous_output(
    spark, summer, processed
):
    assert (
        transform.run_transform(
            summer, create_cities_df(spark, CAPITALS), processed, Days.only(FIRST)
        ).cleaned
        == 0
    )
    assert transform.read_cleaned(spark, processed).count() == 3


def test_repeated_load_raises_duplicate_key_error_and_leaves_tables_unchanged(
    spark, processed, tmp_path
):
    tables = WeatherTables(spark, str(tmp_path))
    tables.load(processed)
    assert "score" not in tables.observations.read().columns
    assert_rows_equal(tables.best_months("Paris", limit=1), [("Paris", 1, 7, 56.8, 1)])
    tables.scores.replace_all(
        transform.read_scores(spark, processed).filter("city = 'Paris'")
    )
    with pytest.raises(DuplicateKeyError):
        tables.load(processed)
    assert (tables.observations.read().count(), tables.scores.read().count()) == (3, 1)
    tables.load(processed, skip_stored=True)
    tables.register()
    assert (
        spark.table("weather_clean").count(),
        spark.table("weather_monthly_scores").count(),
    ) == (3, 3)


def test_load_retry_succeeds_after_failed_score_write(
    spark, processed, tmp_path, monkeypatch
):
    tables = WeatherTables(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_all", lambda *_: 1 / 0)
        tables.load(processed)
    tables.load(processed)
    assert (tables.observations.read().count(), tables.scores.read().count()) == (3, 3)


def test_load_rejects_missing_or_empty_input_files(spark, processed, tmp_path):
    tables = WeatherTables(spark, f"{tmp_path}/tables")
    (tmp_path / "weather_cleaned.csv").write_text(
        "\n".join(read_part_lines(f"{processed}/weather_cleaned.csv")[:1])
    )
    with pytest.raises(FileNotFoundError):
        tables.load(str(tmp_path))
    (tmp_path / "weather_scores.csv").write_text(
        read_part_lines(f"{processed}/weather_scores.csv")[0]
    )
    with pytest.raises(ValueError, match="no rows"):
        tables.load(str(tmp_path))


@pytest.mark.parametrize(
    ("last_line", "fault"),
    [("Paris,7,1,1,1,1,1", "repeats keys"), ("Paris,x", "MALFORMED")],
)
def test_invalid_score_file_aborts_load_before_writing_observations(
    spark, processed, tmp_path, last_line, fault
):
    shutil.copytree(
        f"{processed}/weather_cleaned.csv", tmp_path / "weather_cleaned.csv"
    )
    header = read_part_lines(f"{processed}/weather_scores.csv")[0]
    (tmp_path / "weather_scores.csv").write_text(
        f"{header}\nParis,7,1,1,1,1,1\n{last_line}\n"
    )
    tables = WeatherTables(spark, f"{tmp_path}/tables")
    with pytest.raises(Exception, match=fault):
        tables.load(str(tmp_path))
    assert tables.observations.read().isEmpty()


def test_refresh_scores_drops_untracked_cities_only_on_success(spark, tmp_path):
    rows = [
        record(1, "Alba", FIRST, "realtime", FIRST, "22.5"),
        record(2, "Bel", FIRST, "realtime", FIRST, "0"),
    ]
    records_df = parse_raw_records(create_df(spark, "raw_observations", rows))
    score_table = get_score_table(spark, f"{tmp_path}/t")
    refresh_scores(records_df, create_cities_df(spark, ["Alba", "Bel"]), score_table)
    with pytest.raises(Exception, match="planned failure"):
        refresh_scores(
            failing(records_df), create_cities_df(spark, ["Alba"]), score_table
        )
    assert score_table.read().count() == 2
    refresh_scores(records_df, create_cities_df(spark, ["Alba"]), score_table)
    assert_rows_equal(score_table.read(), [("Alba", 7, 22.5, 50.0, 0.0, 80.0, 1)])


def test_backfill_overwrites_only_selected_days(spark, tmp_path):
    daily_scores_table = transform.get_daily_scores_table(spark, str(tmp_path))
    for temperature, days in (("10", Days()), ("20", Days.only(SECOND))):
        rows = [
            record(day.day, "Alba", FIRST, "historical", day, temperature)
            for day in (FIRST, SECOND)
        ]
        records_df = parse_raw_records(create_df(spark, "raw_observations", rows))
        transform.backfill_daily_scores(
            records_df, create_cities_df(spark, ["Alba"]), daily_scores_table, days
        )
    assert_rows_equal(
        daily_scores_table.read().select("snapshot_date", "avg_temperature"),
        [(FIRST, 10.0), (SECOND, 20.0)],
    )
    transform.backfill_daily_scores(
        records_df.filter("record_id = 1"),
        create_cities_df(spark, ["Bel"]),
        daily_scores_table,
    )
    assert_rows_equal(daily_scores_table.read().select("snapshot_date"), [(SECOND,)])


def test_late_correction_updates_observations_and_scores(spark, tmp_path):
    rows = [
        make_geocode_response(1, "Alba", FIRST),
        make_historical_response(2, "Alba", FIRST, days_back=1, temperature=2.5),
    ]
    for cumulative_rows in (
        rows,
        [
            *rows,
            make_geocode_response(3, "Alba", SECOND),
            make_historical_response(4, "Alba", SECOND, days_back=2),
        ],
    ):
        tables = run_etl(
            create_df(spark, "api_responses", cumulative_rows),
            create_cities_df(spark, ["Alba"]),
            str(tmp_path),
        )
    assert_rows_equal(tables.observations.read().select("temperature"), [(22.5,)])
    assert_rows_equal(
        tables.scores.read().select("avg_temperature", "n_days"), [(22.5, 1)]
    )


@pytest.mark.parametrize(
    ("second_day", "best"),
    [
        (
            [
                make_geocode_response(2, "Alba", SECOND),
                make_historical_response(3, "Alba", SECOND, days_back=1),
            ],
            ("Alba", 1, 7, 48.0, 1),
        ),
        ([make_current_response(2, "Alba", SECOND)], ("Alba", 1, 7, 64.0, 2)),
    ],
    ids=["a backfill loses against the current reading", "the score covers all days"],
)
def test_incremental_runs_match_full_run(spark, tmp_path, second_day, best):
    responses_df = create_df(
        spark,
        "api_responses",
        [make_current_response(1, "Alba", FIRST, temperature=2.5), *second_day],
    )
    for day in (FIRST, SECOND):
        tables = run_etl(
            responses_df,
            create_cities_df(spark, ["Alba"]),
            str(tmp_path),
            Days.only(day),
        )
    assert_rows_equal(tables.best_months(), [best])


def test_single_city_lookup_uses_bucket_pruning(spark, processed, tmp_path, capsys):
    tables = WeatherTables(spark, str(tmp_path), buckets=16)
    tables.load(processed)
    tables.best_months("Paris").explain()
    assert "SelectedBucketsCount: 1 out of 16" in capsys.readouterr().out


def test_etl_rerun_recovers_from_partial_load(spark, landed, tmp_path, monkeypatch):
    cities_df = create_cities_df(spark, ["Alba"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_all", lambda *_: 1 / 0)
        run_etl(landed, cities_df, str(tmp_path))
    tables = run_etl(landed, cities_df, str(tmp_path))
    assert tables.observations.read().count() == 4
    assert_rows_equal(
        tables.best_months(), [("Alba", 1, 7, 80.0, 2), ("Alba", 2, 6, 64.0, 2)]
    )
