"""Tests that staged writes never leave partial outputs, wherever a publish fails."""

from datetime import date

import pytest

from fairweather.sources import files, staging
from fairweather.sources.files import (
    deliver,
    publish,
    write_csv,
    write_json,
    write_keyed_json,
    write_parquet,
)
from fairweather.sources.paths import FileWriter, write_text
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    failing,
    create_df,
    stop_at_rename,
    read_file_contents,
)

SCHEMA = "city string, obs_date date"


@pytest.fixture
def old(spark):
    return create_df(spark, SCHEMA, [("Alba", date(2025, 1, 1))])


@pytest.fixture
def new(spark):
    return create_df(spark, SCHEMA, [("Bel", date(2025, 1, 2))])


def publish_texts(spark, output_dir, **texts):
    with staging.publication(spark, str(output_dir)) as staging_dir:
        for name, text in texts.items():
            write_text(spark, f"{staging_dir}/{name}", text)


def read_published_texts(output_dir):
    return {path.name: path.read_text() for path in output_dir.glob("[a-z]*")}


@pytest.mark.parametrize("write", [write_csv, write_json, write_parquet])
def test_failed_write_preserves_previous_output_and_leaves_no_extra_files(
    old, new, tmp_path, write
):
    write(old, f"{tmp_path}/out")
    files_before = read_file_contents(tmp_path)
    with pytest.raises(Exception, match="planned failure"):
        write(failing(new), f"{tmp_path}/out")
    assert read_file_contents(tmp_path) == files_before


def test_failed_keyed_json_write_preserves_previous_file(
    old, new, tmp_path, monkeypatch
):
    write_keyed_json(old, "city", f"{tmp_path}/out.json")
    files_before = read_file_contents(tmp_path)
    monkeypatch.setattr(FileWriter, "copy", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write_keyed_json(new, "city", f"{tmp_path}/out.json")
    assert read_file_contents(tmp_path) == files_before


def test_multi_output_publish_is_all_or_nothing(old, new, tmp_path, monkeypatch):
    deliver({"one": old, "two": old}, str(tmp_path))
    publish(old, f"{tmp_path}/both")
    files_before = read_file_contents(tmp_path)
    with pytest.raises(Exception, match="planned failure"):
        deliver({"one": new, "two": failing(new)}, str(tmp_path))
    monkeypatch.setattr(files, "write_json", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish(new, f"{tmp_path}/both")
    assert read_file_contents(tmp_path) == files_before


@pytest.mark.parametrize("rename", range(5))
def test_failed_rename_rolls_back_previous_renames(spark, tmp_path, rename):
    publish_texts(spark, tmp_path, a="old", c="old")
    with stop_at_rename(rename, OSError), pytest.raises(OSError):
        publish_texts(spark, tmp_path, a="new", b="new", c="new")
    assert read_published_texts(tmp_path) == {"a": "old", "c": "old"}
    assert not staging.find_pending_outputs(spark, str(tmp_path))


@pytest.mark.parametrize("rename", range(4))
def test_next_publish_completes_commit_interrupted_by_crash(spark, tmp_path, rename):
    publish_texts(spark, tmp_path, a="old", b="old")
    with stop_at_rename(rename), pytest.raises(SimulatedCrash):
        publish_texts(spark, tmp_path, a="killed", b="killed")
    publish_texts(spark, tmp_path, b="next")
    assert read_published_texts(tmp_path) == {"a": "killed", "b": "next"}


def test_partially_staged_output_is_not_published_after_crash(spark, tmp_path):
    with pytest.raises(SimulatedCrash), staging.publication(
        spark, str(tmp_path)
    ) as staging_dir:
        write_text(spark, f"{staging_dir}/a", "half")
        raise SimulatedCrash
    staging.commit_pending_outputs(spark, str(tmp_path))
    assert read_published_texts(tmp_path) == {}


def test_overwrite_deletes_current_run_outputs_and_backs_up_other_files(
    old, new, tmp_path
):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-0.csv").write_text("of an earlier run")
    for df in (old, new, old):
        write_csv(df, f"{tmp_path}/out")
    assert list(read_file_contents(tmp_path / "_replaced").values()) == [
        b"of an earlier run"
    ]
    (tmp_path / "out/notes.txt").write_text("added by hand")
    write_csv(new, f"{tmp_path}/out")
    assert b"added by hand" in read_file_contents(tmp_path / "_replaced").values()


def test_write_can_overwrite_its_own_input_without_returning_stale_cache(
    old, new, tmp_path
):
    cached_df = write_parquet(old, f"{tmp_path}/out").cache()
    assert cached_df.count() == 1
    assert_rows_equal(
        write_parquet(cached_df.union(new), f"{tmp_path}/out"), old.union(new)
    )
    cached_df.unpersist()
