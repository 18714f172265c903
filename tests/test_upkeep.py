"""Tests for recurring jobs on stored tables: history archiving and traveller guides, notifications and dashboards."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fairweather.operators.cities import create_cities_df
from fairweather.operators.feed import convert_archive_to_history
from fairweather.plans import daily, travellers
from fairweather.plans.history import (
    get_cold_storage_table,
    get_history_table,
    import_archive,
    merge_feed,
    archive_old_rows,
)
from fairweather.sources.files import write_csv
from fairweather.sources.tables import Table
from tests.rows import BAD_WEATHER_DAY, make_reading
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    failing,
    create_df,
    stop_at_rename,
    read_part_lines,
)


def june_date(day):
    return date(2024, 6, day)


@pytest.fixture
def live(spark, tmp_path):
    history = get_history_table(spark, f"{tmp_path}/live")
    days = [date(2024, 5, 1), june_date(1), june_date(15), june_date(30), None]
    import_archive(
        create_df(
            spark,
            "feed_history",
            [make_reading(n, "Alba", day) for n, day in enumerate(days)],
        ),
        history,
    )
    return history


@pytest.mark.parametrize("step", ["replace_periods", "append"])
def test_archiving_recovers_from_failure_and_appends_to_existing_partition(
    live, tmp_path, monkeypatch, step
):
    cold_table = get_cold_storage_table(live, f"{tmp_path}/cold")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, step, lambda *_: 1 / 0)
        archive_old_rows(live, cold_table, june_date(15))
    for cutoff in (june_date(15), june_date(20)):
        archive_old_rows(live, cold_table, cutoff)
    assert_rows_equal(live.read().select("origin_id"), [(3,), (4,)])
    assert_rows_equal(
        cold_table.read().select("origin_id", "archive_cutoff"),
        [(0, june_date(15)), (1, june_date(15)), (2, june_date(20))],
    )
    [may_file] = tmp_path.glob("cold/period=2024-05/part-*")
    assert pq.read_metadata(may_file).row_group(0).column(0).compression == "ZSTD"


def test_archiving_does_not_delete_rows_missing_from_cold_storage(
    live, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "append", lambda *_: None)
    with pytest.raises(RuntimeError, match="lacks rows"):
        archive_old_rows(
            live, get_cold_storage_table(live, f"{tmp_path}/cold"), june_date(15)
        )
    assert live.read().count() == 5


def test_merge_feed_deduplicates_against_archived_rows(spark, live, tmp_path):
    archive_old_rows(
        live, get_cold_storage_table(live, f"{tmp_path}/cold"), june_date(15)
    )
    resent_rows = [
        make_reading(n, "Alba", day)
        for n, day in enumerate(
            [date(2024, 5, 1), june_date(1), june_date(2), None], 10
        )
    ]
    merge_feed(create_df(spark, "daily_feed", resent_rows), live)
    assert_rows_equal(live.read().select("origin_id"), [(2,), (3,), (4,), (12,)])
    (tmp_path / "cold").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="archives that are not there"):
        merge_feed(create_df(spark, "daily_feed", resent_rows), live)


def test_advice_is_unchanged_by_partial_or_complete_archiving(
    spark, live, tmp_path, monkeypatch
):
    cold_table = get_cold_storage_table(live, f"{tmp_path}/cold")
    cities_df = create_cities_df(spark, ["Alba"])
    batch_df = create_df(
        spark,
        "daily_feed",
        [
            make_reading(1, "Alba", june_date(2), **BAD_WEATHER_DAY),
            make_reading(2, "Alba", june_date(1)),
        ],
    )

    def assert_advice(cutoff=None):
        status_df, report_df = daily.advise(
            batch_df,
            live,
            cold_table,
            cities_df,
            f"{tmp_path}/out",
            june_date(30),
            cutoff,
        )
        assert_rows_equal(
            status_df, [("Alba", 6, 90.0, 100, 2.0, 40, "Période à éviter")]
        )
        assert_rows_equal(report_df, [(june_date(30), 6, 1, 90.0, 0, [])])

    assert_advice()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_periods", lambda *_: 1 / 0)
        archive_old_rows(live, cold_table, june_date(15))
    assert_advice()
    with stop_at_rename(1), pytest.raises(SimulatedCrash):
        archive_old_rows(live, cold_table, june_date(15))
    assert_advice(cutoff=june_date(20))
    assert (cold_table.read().count(), live.read().count()) == (4, 2)


def test_good_weather_streak_across_batches_notifies_once(spark, tmp_path, monkeypatch):
    profiles_df = create_df(
        spark, "traveler_profiles", [(1, "Alba", 1.0, 1.0, 0.0, 20, 26, [])]
    )
    outbox = travellers.get_outbox_table(spark, str(tmp_path))
    days = [date(2024, 5, 31), june_date(1), june_date(2)]
    batches = [[make_reading(n, "Alba", day)] for n, day in enumerate(days)]
    # A second reading for an already stored day is dropped as a duplicate, so it does not end the streak.
    batches[2].append(make_reading(9, "Alba", june_date(1), **BAD_WEATHER_DAY))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(travellers.dashboard, "opportunities", lambda *_: 1 / 0)
        travellers.queue_notifications(
            profiles_df, create_df(spark, "daily_feed", batches[0]), outbox
        )
    for batch in batches:
        travellers.queue_notifications(
            profiles_df, create_df(spark, "daily_feed", batch), outbox
        )
    assert_rows_equal(spark.read.parquet(outbox.path).select("obs_date"), [(days[0],)])


def test_guides_are_fully_overwritten_and_queryable_by_city(spark, tmp_path):
    guide_table = travellers.get_guide_table(spark, str(tmp_path))
    guide_table.register("guides_for_travellers")
    climate_df = create_df(
        spark,
        "monthly_climate",
        [(n, "Alba", 2024, n, 3.0 * n, 1.0, 5.0, 50.0, 22) for n in (2, 7, 8, 9)],
    )
    history_df = convert_archive_to_history(
        create_df(
            spark,
            "feed_history",
            [make_reading(1, "Alba", june_date(1), **BAD_WEATHER_DAY)],
        )
    )
    for city_names in (["Gone"], ["Alba", "Alba", "Silent"]):
        travellers.publish_guides(
            create_cities_df(spark, city_names), climate_df, history_df, guide_table
        )
    with pytest.raises(Exception, match="planned failure"):
        travellers.publish_guides(
            create_cities_df(spark, ["Alba"]),
            failing(climate_df),
            history_df,
            guide_table,
        )
    alba_guide = ("Alba", None, 92.5, "8,9,7", june_date(1), 40, "Période à éviter")
    assert_rows_equal(
        spark.newSession().table("guides_for_travellers"),
        [alba_guide, ("Silent", *[None] * 6)],
    )
    assert_rows_equal(travellers.find_guide(guide_table, "Alba"), [alba_guide])
    assert travellers.find_guide(guide_table, "Gone").isEmpty()


def test_profile_is_notified_once_per_good_weather_streak(spark, tmp_path):
    profiles = [
        (1, "Alba", 1.0, 1.0, 0.0, 20, 26, ["Alba"]),
        (2, "Alba", 0.0, 0.0, 0.0, 20, 26, []),
    ]
    readings = [
        make_reading(n, "Alba", june_date(n), **(BAD_WEATHER_DAY if n == 3 else {}))
        for n in (1, 2, 3, 4, 6, 7)
    ]
    outbox = travellers.get_outbox_table(spark, str(tmp_path))
    for batch in (readings[:4], readings):
        batch_df = create_df(spark, "daily_feed", batch)
        travellers.queue_notifications(
            create_df(spark, "traveler_profiles", profiles), batch_df, outbox
        )
    assert_rows_equal(
        outbox.read().select("profile_id", "obs_date", "score"),
        [(1, june_date(n), 100.0) for n in (1, 4, 6)],
    )


def test_queue_notifications_does_not_reread_newly_written_files(
    spark, tmp_path, monkeypatch
):
    profiles_df = create_df(
        spark, "traveler_profiles", [(1, "Alba", 1.0, 1.0, 0.0, 20, 26, [])]
    )
    outbox = travellers.get_outbox_table(spark, str(tmp_path))
    original_opportunities = travellers.dashboard.opportunities
    files_read = []

    def spy_opportunities(profiles_df, weather_df, min_score):
        files_read.append({uri.rpartition("/")[2] for uri in weather_df.inputFiles()})
        return original_opportunities(profiles_df, weather_df, min_score)

    monkeypatch.setattr(travellers.dashboard, "opportunities", spy_opportunities)
    for n in (1, 2):
        existing_files = {
            part_file.name for part_file in tmp_path.glob("_city_days/period=*/part-*")
        }
        travellers.queue_notifications(
            profiles_df,
            create_df(spark, "daily_feed", [make_reading(n, "Alba", june_date(n))]),
            outbox,
        )
        assert files_read[-1] == existing_files
    assert_rows_equal(outbox.read().select("obs_date"), [(june_date(1),)])


def test_notifications_prefer_stored_rows_over_resent_rows_and_ignore_invalid_rows(
    spark, tmp_path, as_if_large
):
    first_profile, second_profile = (
        (n, "Alba", 1.0, 1.0, 0.0, 20, 26, [None]) for n in (1, 2)
    )
    may_31 = date(2024, 5, 31)
    outbox = travellers.get_outbox_table(spark, str(tmp_path))
    invalid_rows = [
        make_reading(7, None, june_date(1)),
        make_reading(8, "Alba", None),
        make_reading(9, "Alba", june_date(9), temperature=None),
    ]
    stored_rows = [
        make_reading(1, "Alba", may_31),
        make_reading(2, "Alba", june_date(3), **BAD_WEATHER_DAY),
        make_reading(3, "Alba", june_date(6)),
    ]
    resent_rows = [
        make_reading(0, "Alba", june_date(3)),
        make_reading(4, "Alba", june_date(6), **BAD_WEATHER_DAY),
    ]
    new_rows = [
        make_reading(5, "Alba", june_date(1)),
        make_reading(6, "Alba", june_date(4)),
    ]
    for profiles, batch in (
        ([first_profile], []),
        ([first_profile], stored_rows + invalid_rows),
        ([first_profile, second_profile], 2 * (resent_rows + new_rows + invalid_rows)),
    ):
        profiles_df = create_df(spark, "traveler_profiles", profiles)
        travellers.queue_notifications(
            profiles_df, create_df(spark, "daily_feed", batch), outbox
        )
    expected = [
        (1, may_31),
        (1, june_date(4)),
        (1, june_date(6)),
        (2, june_date(4)),
        (2, june_date(6)),
    ]
    assert_rows_equal(outbox.read().select("profile_id", "obs_date"), expected)


def test_failed_publish_preserves_previous_dashboard_table(
    spark, tmp_path, monkeypatch
):
    archive_df = create_df(
        spark,
        "feed_history",
        [
            make_reading(1, "Alba", june_date(1)),
            make_reading(2, "Écluse", june_date(1)),
        ],
    )
    batch_df = create_df(spark, "daily_feed", [])
    output_dir = str(tmp_path)
    for city_name in ("Alba", "Écluse"):
        dashboard_df = travellers.publish_typical_year(
            archive_df, batch_df, create_cities_df(spark, [city_name]), output_dir
        )
    with pytest.raises(Exception, match="planned failure"):
        travellers.publish_typical_year(
            failing(archive_df), batch_df, create_cities_df(spark, ["Alba"]), output_dir
        )
    monkeypatch.setattr(
        travellers, "write_csv", lambda df, path: write_csv(failing(df), path)
    )
    with pytest.raises(Exception, match="planned failure"):
        travellers.publish_typical_year(
            archive_df, batch_df, create_cities_df(spark, ["Alba"]), output_dir
        )
    assert_rows_equal(dashboard_df.select("city_name"), [("Écluse",)])
    assert read_part_lines(tmp_path / "dashboard_months.csv")[1:] == [
        "Écluse,6,25.0,0.0,5.0,50.0,1"
    ]
