"""Tests for catalog tables as seen by external SQL readers."""

import os
import uuid
from dataclasses import replace
from datetime import date

import pytest

from fairweather.sources import catalog
from fairweather.sources.catalog import CatalogTable, list_superseded_dirs
from fairweather.sources.tables import DuplicateKeyError, Table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    failing,
    create_df,
    corrupt_files,
    count_parquet_rows,
)

SCHEMA = "city string, day date, seq int"
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 1)
JULY = date(2024, 7, 1)
STORED_ROWS = [("Alba", MAY, 1), ("Bel", MAY, 2), ("Alba", JUNE, 3), (None, None, 4)]


@pytest.fixture
def name():
    return f"days_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path, name):
    table = CatalogTable(
        spark,
        os.path.relpath(tmp_path / "it's a table"),
        SCHEMA,
        ["city", "day"],
        "day",
        buckets=4,
    )
    table.register(name)
    table.append(create_df(spark, SCHEMA, STORED_ROWS))
    return table


def read_via_sql(spark, name):
    return spark.sql(
        "SELECT city, day, seq FROM IDENTIFIER(:name)", args={"name": name}
    )


def test_sql_sees_writes_from_other_sessions_without_reregistering(spark, table, name):
    reader = spark.newSession()
    writer_table = replace(table, spark=spark.newSession(), buckets=99)
    assert_rows_equal(read_via_sql(reader, name), STORED_ROWS)
    writer_table.upsert(
        create_df(writer_table.spark, SCHEMA, [("Alba", MAY, 5), ("Alba", JULY, 6)])
    )
    new_rows = [("Cor", MAY, 7), ("Cor", date(2020, 1, 1), 8)]
    writer_table.append_unique(create_df(writer_table.spark, SCHEMA, new_rows))
    writer_table.replace_periods(writer_table.read().limit(0), ["2024-06"])
    expected = [
        ("Alba", MAY, 5),
        STORED_ROWS[1],
        STORED_ROWS[3],
        ("Alba", JULY, 6),
        *new_rows,
    ]
    assert_rows_equal(read_via_sql(reader, name), expected)
    assert_rows_equal(
        read_via_sql(reader, name).filter("city = 'Alba'"),
        [row for row in expected if row[0] == "Alba"],
    )
    assert_rows_equal(table.read(), expected)
    with pytest.raises(DuplicateKeyError):
        table.append_unique(create_df(spark, SCHEMA, new_rows))


def test_partition_overwrite_writes_once_and_keeps_files_for_running_queries(
    spark, table, name, tmp_path
):
    snapshot_df = table.read()
    table.replace_periods(create_df(spark, SCHEMA, [("Cor", MAY, 5)]))
    assert count_parquet_rows(tmp_path) == len(STORED_ROWS) + 1
    assert_rows_equal(snapshot_df, STORED_ROWS)
    assert list_superseded_dirs(spark, table.path) == [
        f"{table.path}/v000000/period=2024-05"
    ]


@pytest.mark.parametrize("step", range(4))
def test_overwrite_is_atomic_per_partition_after_crash(
    spark, table, name, monkeypatch, step
):
    new_rows = [("Cor", MAY, 5), ("Cor", JUNE, 6)]
    step_counter = iter(range(9))

    def inject_crash(func, is_step=lambda *_: True):
        def wrapper(*args, **kwargs):
            if is_step(*args) and next(step_counter) == step:
                raise SimulatedCrash
            return func(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(catalog, "touch", inject_crash(catalog.touch))
        patch.setattr(
            spark,
            "sql",
            inject_crash(spark.sql, lambda statement: statement.startswith("ALTER")),
        )
        table.replace_periods(create_df(spark, SCHEMA, new_rows))
    may_rows = new_rows[:1] if step > 1 else STORED_ROWS[:2]
    june_rows = new_rows[1:] if step > 2 else STORED_ROWS[2:3]
    assert_rows_equal(
        read_via_sql(spark, name), [*may_rows, *june_rows, STORED_ROWS[3]]
    )
    table.create()
    for df in (read_via_sql(spark, name), table.read()):
        assert_rows_equal(df, [*new_rows, STORED_ROWS[3]] if step else STORED_ROWS)


def test_undated_table_is_replaced_atomically(spark, tmp_path, name):
    table = CatalogTable(spark, str(tmp_path), SCHEMA, ["city", "day"])
    df = create_df(spark, SCHEMA, STORED_ROWS)
    assert table.as_catalogued().isEmpty()
    table.replace_all(df)
    table.register(name)
    with pytest.raises(Exception, match="planned failure"):
        table.replace_all(failing(df))
    assert_rows_equal(spark.table(name), STORED_ROWS)
    assert count_parquet_rows(tmp_path) == len(STORED_ROWS)
    for n_rows in (1, 0):
        table.replace_all(df.filter(f"seq <= {n_rows}"))
        assert_rows_equal(spark.table(name), STORED_ROWS[:n_rows])
    table.append(df)
    assert_rows_equal(table.read(), STORED_ROWS)


def test_create_recovers_catalog_entry_from_table_directories(spark, table, name):
    table.upsert(create_df(spark, SCHEMA, [("Alba", MAY, 5)]))
    spark.sql(f"DROP TABLE {name}")
    table.create()
    assert_rows_equal(read_via_sql(spark, name), [("Alba", MAY, 5), *STORED_ROWS[1:]])


def test_rejects_name_or_path_owned_by_another_table(spark, table, name, tmp_path):
    with pytest.raises(ValueError, match="belongs to another table"):
        replace(table, path=f"{tmp_path}/other").register(name)
    assert_rows_equal(read_via_sql(spark, name), STORED_ROWS)
    Table(spark, f"{tmp_path}/plain", SCHEMA, table.key, "day").append(table.read())
    with pytest.raises(ValueError, match="without buckets"):
        replace(table, path=f"{tmp_path}/plain").create()


def test_lookup_uses_bucket_pruning(spark, table, tmp_path):
    table.upsert(
        create_df(
            spark,
            SCHEMA,
            [(f"Town {n}", day, n) for n in range(20) for day in (MAY, JULY)],
        )
    )
    bucket = spark.sql("SELECT pmod(hash('Alba'), 4)").first()[0]
    corrupt_files(
        part for part in tmp_path.rglob("part-*") if f"_{bucket:05}." not in part.name
    )
    assert_rows_equal(
        table.as_catalogued().filter("city = 'Alba'"), [STORED_ROWS[0], STORED_ROWS[2]]
    )
