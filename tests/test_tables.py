from dataclasses import replace
from datetime import date

import pytest

from fairweather.operators.dedup import keep_first_per_key
from fairweather.sources.tables import DuplicateKeyError, ShardedTable, Table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    failing,
    create_df,
    stop_at_rename,
)

SCHEMA = "city string, day date, seq int"
MAY, JUNE = date(2024, 5, 31), date(2024, 6, 1)
STORED_ROWS = [("Alba", MAY, 1), ("Alba", JUNE, 2), (None, None, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, f"{tmp_path}/table", SCHEMA, key=["city", "day"], dated_by="day"
    )
    table.append(create_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_create_does_not_overwrite_existing_table(spark, tmp_path, table):
    new_table = Table(spark, f"{tmp_path}/new", SCHEMA, key=["city"])
    assert not new_table.exists() and new_table.read().isEmpty()
    new_table.create()
    table.create()
    assert new_table.exists() and new_table.read().isEmpty()
    assert_rows_equal(table.read(), STORED_ROWS)


def test_read_lists_only_requested_partitions(table):
    may_df = table.read(["2024-05", "1999-01"])
    assert all("period=2024-05" in path for path in may_df.inputFiles())
    assert_rows_equal(may_df, STORED_ROWS[:1])


def test_append_unique_rejects_entire_batch_on_duplicate_key(spark, table):
    batch = [("Alba", MAY, 4), ("Bel", MAY, 5), ("Cor", JUNE, 6), ("Cor", JUNE, 6)]
    with pytest.raises(DuplicateKeyError) as exc_info:
        table.append_unique(create_df(spark, SCHEMA, batch))
    expected_conflicts = [
        ("Alba", MAY, 1, 1, "already_stored"),
        ("Cor", JUNE, 2, 0, "repeated_in_batch"),
    ]
    assert_rows_equal(exc_info.value.clashes, expected_conflicts)
    assert_rows_equal(table.read(), STORED_ROWS)


def test_append_unique_writes_conflict_free_batch_with_table_schema(spark, table):
    batch = [("alba", MAY, 4), (None, None, 5), (None, None, 5)]
    table.append_unique(
        create_df(spark, SCHEMA, batch).selectExpr("0.5 AS score", "seq", "day", "city")
    )
    assert_rows_equal(table.read(), STORED_ROWS + batch)


def test_insert_new_preserves_existing_rows_and_is_idempotent(spark, table):
    batch_df = create_df(
        spark,
        SCHEMA,
        [("Alba", MAY, 0), (None, None, 0), ("Bel", MAY, 9), ("Bel", MAY, 8)],
    )
    for _ in range(2):
        table.insert_new(keep_first_per_key(batch_df, table.key, ["seq"]))
        assert_rows_equal(table.read(), [*STORED_ROWS, ("Bel", MAY, 8)])


def test_rejects_change_of_partition_granularity(spark, table):
    with pytest.raises(ValueError, match="not partitioned by day"):
        replace(table, grain="day").insert_new(create_df(spark, SCHEMA, STORED_ROWS))
    assert_rows_equal(table.read(), STORED_ROWS)


def test_partition_overwrite_preserves_other_partitions(spark, table):
    table.replace_periods(create_df(spark, SCHEMA, [("Bel", MAY, 4)]))
    assert_rows_equal(table.read(), [("Bel", MAY, 4), *STORED_ROWS[1:]])
    with pytest.raises(ValueError, match="period by period"):
        table.replace_all(table.read())


def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(spark, table):
    june_files = table.read(["2024-06"]).inputFiles()
    table.upsert(create_df(spark, SCHEMA, [("Bel", MAY, 4), (None, None, 5)]))
    assert_rows_equal(
        table.read(), [*STORED_ROWS[:2], ("Bel", MAY, 4), (None, None, 5)]
    )
    assert table.read(["2024-06"]).inputFiles() == june_files


def test_compact_merges_small_files_and_skips_already_compact_partitions(
    spark, table, configure
):
    extra_rows = [(f"City {n}", MAY, n) for n in range(20)]
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    table.append(create_df(spark, SCHEMA, extra_rows))
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    june_files = table.read(["2024-06"]).inputFiles()
    table.compact(["2024-05", "2024-06", "1999-01"])
    assert_rows_equal(table.read(), STORED_ROWS + extra_rows)
    assert len(table.read(["2024-05"]).inputFiles()) == 1
    assert table.read(["2024-06"]).inputFiles() == june_files


@pytest.mark.parametrize("rename", range(4))
def test_crash_during_partition_swap_causes_no_data_loss(spark, table, rename):
    with stop_at_rename(rename), pytest.raises(SimulatedCrash):
        table.replace_periods(create_df(spark, SCHEMA, [("Bel", JUNE, 4)]), ["2024-05"])
    expected_rows = [("Bel", JUNE, 4), STORED_ROWS[2]]
    assert_rows_equal(table.read(), expected_rows)
    table.insert_new(create_df(spark, SCHEMA, [("Bel", JUNE, 0), ("Cor", MAY, 5)]))
    assert_rows_equal(
        spark.read.parquet(table.path).drop("period"), [*expected_rows, ("Cor", MAY, 5)]
    )


def test_upsert_writes_data_once(spark, table, monkeypatch):
    original_writer, writer_calls = Table._writer, []
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda *args: writer_calls.append(args) or original_writer(*args),
    )
    table.upsert(create_df(spark, SCHEMA, [("Alba", MAY, 4)]))
    assert len(writer_calls) == 1


@pytest.mark.parametrize(
    "write", [Table.append, Table.insert_new, Table.upsert, Table.replace_periods]
)
def test_failed_write_preserves_existing_rows(spark, table, write):
    with pytest.raises(Exception, match="planned failure"):
        write(table, failing(create_df(spark, SCHEMA, [("Bel", MAY, 4)])))
    assert_rows_equal(table.read(), STORED_ROWS)


def test_replace_all_preserves_rows_on_failure_and_accepts_empty_input(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/undated", SCHEMA, key=["seq"])
    df = create_df(spark, SCHEMA, STORED_ROWS)
    table.replace_all(df)
    with pytest.raises(Exception, match="planned failure"):
        table.replace_all(failing(df))
    assert_rows_equal(table.read(), STORED_ROWS)
    for row_count in (1, 0):
        table.replace_all(df.filter(f"seq <= {row_count}"))
        assert_rows_equal(table.read(), STORED_ROWS[:row_count])


def test_upsert_rewrites_only_affected_shard(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path), SCHEMA, ["city"])
    rows = [(f"Town {n}", MAY, n) for n in range(50)]
    table.upsert(create_df(spark, SCHEMA, rows))
    original_files = set(table.read().inputFiles())
    table.upsert(create_df(spark, SCHEMA, [("Town 0", JUNE, 0)]))
    assert_rows_equal(table.read(), [("Town 0", JUNE, 0), *rows[1:]])
    assert (
        len(original_files),
        len(original_files - set(table.read().inputFiles())),
    ) == (8, 1)
    with pytest.raises(ValueError, match="not cut into 4 shards"):
        replace(table, shards=4).upsert(table.read())
