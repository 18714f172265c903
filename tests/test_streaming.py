"""Streaming tests covering late data, duplicates across micro-batches and restarts from checkpoints."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from fairweather.operators import advice
from fairweather.operators.cities import create_cities_df, filter_tracked_cities
from fairweather.operators.feed import convert_archive_to_history
from fairweather.plans.history import (
    get_cold_storage_table,
    get_history_table,
    import_archive,
    merge_feed,
    archive_old_rows,
)
from fairweather.sources.files import CSV_WRITE_OPTIONS
from fairweather.sources.tables import Table
from fairweather.streaming import feed, rollups
from fairweather.streaming.landing import LandingZone
from tests.rows import (
    BAD_WEATHER_DAY,
    make_current_response,
    make_reading,
    record,
    make_unauthorized_response,
    make_response,
)
from tests.support import assert_rows_equal, create_df, stop_at_rename

LONG_AGO = date(2001, 1, 15)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def write_to_landing(landing, dataset, rows):
    writer = (
        create_df(landing.spark, dataset, rows)
        .coalesce(1)
        .write.options(**CSV_WRITE_OPTIONS)
    )
    writer.save(landing.folder, landing.file_format, mode="append")


def test_ingest_inserts_only_new_keys_including_late_data(spark, landing, output):
    landing = replace(landing, file_format="csv", files_per_batch=1)
    history = get_history_table(spark, output)
    import_archive(
        create_df(spark, "feed_history", [make_reading(9, "Alba", MAY)]), history
    )
    first_batch = [
        make_reading(1, "Alba", MAY),
        make_reading(2, "Alba", JUNE, humidity=255),
        make_reading(3, None, None),
    ]
    write_to_landing(landing, "daily_feed", first_batch)
    write_to_landing(
        landing,
        "daily_feed",
        [make_reading(4, "Alba", JUNE), make_reading(5, None, None)],
    )
    feed.ingest_feed(landing, history)
    write_to_landing(
        landing, "daily_feed", [*first_batch, make_reading(6, "Alba", LONG_AGO)]
    )
    merged_df = feed.ingest_feed(landing, history).read()
    assert_rows_equal(
        merged_df.select("origin", "origin_id"),
        [("history", 9), ("feed", 3), ("feed", 4), ("feed", 6)],
    )


def test_alerts_are_deduplicated_by_feed_id(landing, output):
    bad_weather_rows = [
        make_reading(n, city, MAY, **BAD_WEATHER_DAY)
        for n, city in enumerate(["Alba", "Alba", None])
    ]
    for rows, expected_ids in (
        (
            [bad_weather_rows[0], bad_weather_rows[0], make_reading(7, "Alba", JUNE)],
            [(0,)],
        ),
        (bad_weather_rows, [(0,), (1,)]),
    ):
        write_to_landing(landing, "daily_feed", rows)
        assert_rows_equal(
            feed.raise_alerts(landing, output).read().select("feed_id"), expected_ids
        )


def test_polling_stream_processes_new_files_until_stopped(spark, landing, output):
    landing = replace(landing, poll_every="1 second")
    write_to_landing(landing, "daily_feed", [])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(feed.raise_alerts, landing, output)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_to_landing(
                landing, "daily_feed", [make_reading(1, "Alba", MAY, **BAD_WEATHER_DAY)]
            )
            # Wait twice: the first call may return on a trigger that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().read().count() == 1


def test_city_status_resumes_from_state_without_rereading_files(
    spark, landing, output, tmp_path
):
    write_to_landing(
        landing,
        "feed_history",
        [make_reading(5, "Alba", MAY, **BAD_WEATHER_DAY), make_reading(6, "Bel", MAY)],
    )
    assert (
        feed.keep_city_status(
            landing, create_cities_df(spark, ["Alba", "Alba"]), output
        )
        .read()
        .count()
        == 1
    )
    for processed_file in tmp_path.glob("landing/part-*"):
        processed_file.write_text("made unreadable for this test")
    write_to_landing(landing, "feed_history", [make_reading(4, "Alba", JUNE)])
    assert_rows_equal(
        feed.keep_city_status(
            landing, create_cities_df(spark, ["Alba", "Bel"]), output
        ).read(),
        [
            ("Alba", 2, 70.0, 100, 2.0, 40, "Période à éviter"),
            ("Bel", 1, 100.0, 100, 25.0, 100, "Excellente période"),
        ],
    )


def test_city_status_emits_only_updated_city_and_matches_batch_after_restart(
    spark, landing, output, tmp_path, monkeypatch
):
    city_names = [f"Town {n}" for n in range(30)]
    rows = [make_reading(n, name, MAY) for n, name in enumerate(city_names)] + [
        make_reading(99, "Town 3", JUNE, **BAD_WEATHER_DAY)
    ]
    write_to_landing(landing, "feed_history", rows[:-1])
    feed.keep_city_status(landing, create_cities_df(spark, city_names[:20]), output)
    write_to_landing(landing, "feed_history", rows[-1:])
    emitted_rows = []
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Table,
            "periods_of",
            lambda _, batch_df: emitted_rows.extend(batch_df.collect()) or 1 / 0,
        )
        feed.keep_city_status(landing, create_cities_df(spark, city_names[:20]), output)
    assert [row.city for row in emitted_rows] == ["Town 3"]

    batch_status_df = advice.city_status(
        convert_archive_to_history(create_df(spark, "feed_history", rows))
    )
    # The second restart has no new input files; only the list of tracked cities changes.
    for tracked_df in (
        create_cities_df(spark, city_names[:20]),
        create_cities_df(spark, city_names[2:]),
    ):
        assert_rows_equal(
            feed.keep_city_status(landing, tracked_df, output).read(),
            filter_tracked_cities(batch_status_df, tracked_df),
        )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_city_status_streams_from_history_table_across_appends_and_archiving(
    spark, landing, output
):
    history = get_history_table(spark, landing.folder)
    cities_df = create_cities_df(spark, ["Alba"])
    import_archive(
        create_df(spark, "feed_history", [make_reading(9, "Alba", JUNE)]), history
    )
    feed.follow_history(landing, cities_df, output)
    merge_feed(
        create_df(
            spark,
            "daily_feed",
            [
                make_reading(1, "Alba", MAY, **BAD_WEATHER_DAY),
                make_reading(2, "Alba", JUNE),
            ],
        ),
        history,
    )
    status_df = feed.follow_history(landing, cities_df, output).read()
    assert_rows_equal(status_df, [("Alba", 2, 70.0, 100, 2.0, 40, "Période à éviter")])
    merge_feed(
        create_df(spark, "daily_feed", [make_reading(3, "Alba", date(2024, 5, 1))]),
        history,
    )
    status_before_archiving = (
        feed.follow_history(landing, cities_df, output).read().collect()
    )
    archive_old_rows(
        history,
        get_cold_storage_table(history, f"{output}-archive"),
        cutoff=date(2024, 5, 15),
    )
    assert_rows_equal(
        feed.follow_history(landing, cities_df, output).read(), status_before_archiving
    )


@pytest.mark.parametrize("step", ["replace_periods", "_writer", "append"])
def test_monthly_scores_recover_from_failure_between_ledger_and_summary_writes(
    landing, output, monkeypatch, step
):
    write_to_landing(landing, "daily_feed", [make_reading(1, "Alba", MAY)])
    rollups.keep_monthly_scores(landing, output)
    late_rows = [
        make_reading(n, "Alba", day, **BAD_WEATHER_DAY)
        for n, day in enumerate([MAY, date(2024, 5, 2), LONG_AGO], 2)
    ]
    write_to_landing(landing, "daily_feed", late_rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, step, lambda *_: 1 / 0)
        rollups.keep_monthly_scores(landing, output)
    assert_rows_equal(
        rollups.keep_monthly_scores(landing, output).read(),
        [
            ("Alba", date(2024, 5, 1), 2, 70.0, 13.5, 100),
            ("Alba", date(2001, 1, 1), 1, 40.0, 2.0, 40),
        ],
    )


def test_late_row_recomputes_only_affected_group(landing, output, monkeypatch):
    write_to_landing(
        landing,
        "daily_feed",
        [
            make_reading(1, "Alba", MAY),
            make_reading(2, "Bel", MAY),
            make_reading(3, "Alba", JUNE),
        ],
    )
    rollups.keep_monthly_scores(landing, output)
    original_monthly_summary = advice.monthly_summary
    aggregated_ids = []

    def spy_monthly_summary(days_df):
        aggregated_ids.extend(
            [] if days_df.isStreaming else days_df.select("feed_id").collect()
        )
        return original_monthly_summary(days_df)

    monkeypatch.setattr(advice, "monthly_summary", spy_monthly_summary)
    write_to_landing(landing, "daily_feed", [make_reading(4, "Alba", date(2024, 5, 2))])
    monthly_df = rollups.keep_monthly_scores(landing, output).read()
    assert_rows_equal(aggregated_ids, [(1,), (4,)])
    assert_rows_equal(
        monthly_df.select("city", "n_days"), [("Alba", 2), ("Alba", 1), ("Bel", 1)]
    )


def test_ledger_compaction_preserves_all_events(landing, output, configure, tmp_path):
    readings = [make_reading(n, "Alba", date(2024, 5, n)) for n in range(1, 22)]
    write_to_landing(landing, "daily_feed", readings[:20])
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    rollups.keep_monthly_scores(landing, output)
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    assert len(list(tmp_path.glob("output/city_days/period=*/part-*"))) == 20
    write_to_landing(landing, "daily_feed", readings[10:])
    assert_rows_equal(
        rollups.keep_monthly_scores(landing, output).read().select("n_days"), [(21,)]
    )
    assert len(list(tmp_path.glob("output/city_days/period=*/part-*"))) == 2


# One case per ledger-backed rollup: (stream function, dataset, factory for the nth event, event count column).
ROLLUP_CASES = {
    "scores": (
        rollups.keep_monthly_scores,
        "daily_feed",
        lambda n: make_reading(n, "A", date(2024, 5, n)),
        "n_days",
    ),
    "temperatures": (
        rollups.keep_daily_temperatures,
        "hourly_series",
        lambda n: (1, "A", datetime(2024, 5, 1, n), 4.0),
        "n_readings",
    ),
    "service health": (
        rollups.keep_service_health,
        "api_responses",
        lambda n: make_current_response(n, "A", MAY),
        "n_calls",
    ),
}


# Renames 0 and 1 happen during ledger compaction; renames 2 and 3 during the summary write.
@pytest.mark.parametrize(
    ("ledger", "rename"), [*zip([*ROLLUP_CASES, "scores"], (1, 0, 1, 3), strict=True)]
)
def test_events_are_not_double_counted_after_failure_during_compaction(
    landing, output, configure, ledger, rename
):
    run_rollup, dataset, make_event, count_column = ROLLUP_CASES[ledger]
    events = [make_event(n) for n in range(1, 23)]
    write_to_landing(landing, dataset, events[:20])
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    run_rollup(landing, output)
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    write_to_landing(landing, dataset, events[10:21])
    with stop_at_rename(rename, OSError, lasting=True), pytest.raises(
        StreamingQueryException
    ):
        run_rollup(landing, output)
    write_to_landing(landing, dataset, events[20:])
    assert_rows_equal(run_rollup(landing, output).read().select(count_column), [(22,)])


def test_upsert_replaces_observation_only_with_higher_priority_record(landing, output):
    cases = [
        (record(2, "Alba", MAY, "historical", MAY, "10"), (2, 10.0)),
        (record(1, "Alba", MAY, "realtime", MAY, None), (1, None)),
        (record(3, "Alba", MAY, "historical", JUNE, "30"), (1, None)),
    ]
    for incoming, expected in cases:
        write_to_landing(landing, "raw_observations", [incoming, cases[0][0]])
        stored_df = rollups.upsert_best_observations(landing, output).read()
        assert_rows_equal(stored_df.select("record_id", "temperature"), [expected])


def test_daily_temperatures_deduplicate_readings_and_skip_unaffected_partitions(
    landing, output
):
    night = datetime(2024, 3, 31, 2)
    noon = datetime(2024, 3, 31, 12)
    write_to_landing(
        landing,
        "hourly_series",
        [(1, "Alba", night, 4.0), (1, "Alba", datetime(2024, 4, 1), 0.0)],
    )
    unaffected_files = (
        rollups.keep_daily_temperatures(landing, output)
        .read(["2024-04-01"])
        .inputFiles()
    )
    write_to_landing(
        landing,
        "hourly_series",
        [(1, None, night, 4.0), (1, "Alba", noon, 10.0), (1, "Alba", noon, nan)],
    )
    daily_table = rollups.keep_daily_temperatures(landing, output)
    expected = [
        (1, night.date(), 2, 4.0, 10.0, 7.0, 6.0),
        (1, date(2024, 4, 1), 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(daily_table.read(), expected)
    assert daily_table.read(["2024-04-01"]).inputFiles() == unaffected_files


def test_daily_temperatures_check_ledger_only_for_existing_days_and_cache_summary(
    landing, output, monkeypatch
):
    night = datetime(2024, 5, 31, 2)
    noon = datetime(2024, 5, 31, 12)
    next_day = datetime(2024, 6, 1)
    write_to_landing(landing, "hourly_series", [(1, "Alba", night, 4.0)])
    rollups.keep_daily_temperatures(landing, output)
    original_lookup = rollups.lookup
    original_anti_join = rollups.without_keys_of
    original_upsert = Table.upsert
    captured = {}

    def spy_lookup(df, groups_df, *args):
        captured["looked up"] = groups_df.select("_group.*").collect()
        return original_lookup(df, groups_df, *args)

    def spy_anti_join(df, *args):
        captured["compared"] = df.collect()
        return original_anti_join(df, *args)

    def spy_upsert(table, df, periods):
        captured["summary is cached"] = df.is_cached
        original_upsert(table, df, periods)

    monkeypatch.setattr(rollups, "lookup", spy_lookup)
    monkeypatch.setattr(rollups, "without_keys_of", spy_anti_join)
    monkeypatch.setattr(Table, "upsert", spy_upsert)
    write_to_landing(
        landing,
        "hourly_series",
        [
            (1, "Alba", noon, 10.0),
            (1, "Alba", next_day, 1.0),
            (2, "Bel", next_day, 2.0),
        ],
    )
    daily_df = rollups.keep_daily_temperatures(landing, output).read()
    assert_rows_equal(
        daily_df.select("station_id", "obs_date", "mean_temp"),
        [(1, MAY, 7.0), (1, JUNE, 1.0), (2, JUNE, 2.0)],
    )
    assert captured == {
        "looked up": [(1, MAY)],
        "compared": [(1, noon, 10.0)],
        "summary is cached": True,
    }


def test_invalid_and_duplicate_readings_are_handled_consistently_for_existing_and_new_days(
    spark, landing, output
):
    def make_edge_case_rows(obs_time):
        invalid_rows = [
            (None, "Alba", obs_time, 1.0),
            (1, "Alba", None, 1.0),
            (1, "Alba", obs_time, None),
        ]
        return [
            *invalid_rows,
            (1, "Alba", obs_time, nan),
            *[(1, None, obs_time, 4.0)] * 2,
            (1, "Alba", obs_time, 6.0),
        ]

    may_rows = make_edge_case_rows(datetime(2024, 5, 31, 23))
    june_rows = make_edge_case_rows(datetime(2024, 6, 1))
    for rows in ([], may_rows, may_rows + june_rows):
        write_to_landing(landing, "hourly_series", rows)
        daily_table = rollups.keep_daily_temperatures(landing, output)
    assert_rows_equal(
        daily_table.read(), [(1, day, 2, 4.0, 6.0, 5.0, 2.0) for day in (MAY, JUNE)]
    )
    assert spark.read.parquet(f"{output}/readings").count() == 4


def test_service_health_deduplicates_responses(landing, output):
    throttled_response = make_response(2, "current", "Alba", MAY, {}, status_code=429)
    for rows in (
        [make_current_response(1, "Alba", MAY), throttled_response],
        [throttled_response, make_unauthorized_response(3, "Alba", LONG_AGO)],
        [],
    ):
        write_to_landing(landing, "api_responses", rows)
        health_table = rollups.keep_service_health(landing, output)
    assert_rows_equal(
        health_table.read(),
        [(MAY, "current", 2, 1, 0, 1, 1), (LONG_AGO, "historical", 1, 0, 1, 0, 0)],
    )
