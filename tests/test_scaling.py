"""Tests for the operators that distribute large and skewed inputs, and for the physical plans of queries."""

import random
import re
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from fairweather import session
from fairweather.operators import dedup
from fairweather.operators.dedup import (
    keep_first_per_key,
    keep_last_per_key,
    keep_last_per_key_hash_agg,
)
from fairweather.operators.joins import (
    lookup,
    bloom_filter_by_key,
    range_join,
    salted_join,
    without_keys_of,
)
from fairweather.operators.quartiles import (
    compute_box_plot_stats,
    find_outliers,
    compute_quartiles,
)
from fairweather.operators.ranking import with_rank, get_top_k_per_group
from fairweather.queries.catalog import QUERIES
from tests.support import assert_rows_equal, create_df


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates of a single row."""
    rows = (
        [("busy", 0)] * 1000 + [(f"key {n % 50}", n) for n in range(2000)] + [(None, 1)]
    )
    return create_df(spark, "key string, amount int", rows).repartition(16)


@pytest.fixture
def labels(spark):
    edge_cases = [("busy", "first"), ("busy", "second"), (None, "never")]
    return create_df(
        spark,
        "key string, label string",
        edge_cases + [(f"key {n}", "only") for n in range(40)],
    )


def test_dedup_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    df = create_df(
        spark,
        "key string, seq int, x double",
        [("a", 2, None), ("a", 1, 22), (None, 1, 5), (None, 2, 6)],
    )
    assert_rows_equal(
        keep_first_per_key(df, ["key"], ["seq"]), [("a", 1, 22.0), (None, 1, 5.0)]
    )
    assert_rows_equal(
        keep_last_per_key(df, ["key"], ["seq"], "n"),
        [("a", 2, None, 2), (None, 2, 6.0, 2)],
    )


@pytest.mark.parametrize(
    ("ids", "most_texts", "is_sorted"),
    [
        ([-(2**63), 2**38 - 2**63], 99, False),
        ([2**63 - 2, 2**63 - 1], 99, False),
        ([-(2**63), 2**63 - 1], 99, True),
        ([0, 1], 3, True),
    ],
)
def test_hash_agg_dedup_avoids_sort_unless_order_range_or_string_cardinality_is_too_large(
    spark, monkeypatch, capsys, ids, most_texts, is_sorted
):
    monkeypatch.setattr(dedup, "MAX_TEXT_COMBINATIONS", most_texts)
    rng = random.Random(0)
    strings = [None, "", 'é"\\']
    sort_keys = list(
        product(
            [None, date(1, 1, 1), date(1969, 12, 31), date(9999, 12, 31)], [None, *ids]
        )
    )
    rows = [
        (
            key,
            *sort_key,
            rng.choice(strings),
            rng.choice(strings),
            rng.choice([None, 1.5]),
        )
        for key in [None, *range(60)]
        for sort_key in rng.sample(sort_keys, 3)
    ]
    df = create_df(
        spark, "key int, day date, id bigint, a string, b string, x double", rows
    )
    deduped_df = keep_last_per_key_hash_agg(df, ["key"], ["day", "id"], count_as="n")
    assert_rows_equal(
        deduped_df, keep_last_per_key(df, ["key"], ["day", "id"], count_as="n")
    )
    assert ("SortAggregate" in get_query_plan(deduped_df, capsys)) == is_sorted


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, skewed, labels, how):
    assert_rows_equal(
        salted_join(skewed, labels, ["key"], how, rows_per_salt=30),
        skewed.join(labels, "key", how),
    )


def test_salted_join_spreads_exact_duplicates_across_partitions(
    as_if_large, skewed, labels
):
    joined_df = salted_join(skewed, labels, ["key"], "left_semi", rows_per_salt=30)
    rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
    assert max(np.bincount([row.task for row in rows if row.key == "busy"])) < 600


def test_salted_join_uses_sort_merge_join_regardless_of_size_estimate(labels, capsys):
    joined_df = salted_join(labels.select("key").limit(1), labels, ["key"])
    assert re.search(
        r"SortMergeJoin \[key#\d+, _salt", get_query_plan(joined_df, capsys)
    )


def test_salted_join_rejects_full_outer_join(skewed, labels):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, labels, ["key"], "full")


def test_lookup_broadcasts_only_within_threshold(configure, skewed, labels, capsys):
    assert "_salt" not in get_query_plan(lookup(skewed, labels, ["key"]), capsys)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert re.search(
        r"SortMergeJoin \[key#\d+, _salt",
        get_query_plan(lookup(skewed, labels, ["key"]), capsys),
    )


def test_lookup_broadcasts_small_table_with_overestimated_size(
    spark, configure, skewed, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100kb"})
    counts_df = (
        spark.range(500_000)
        .groupBy((col("id") % 3).cast("string").alias("key"))
        .count()
    )
    assert "_salt" not in get_query_plan(lookup(skewed, counts_df, ["key"]), capsys)


def test_lookup_does_not_broadcast_table_that_is_small_only_on_disk(
    spark, configure, skewed, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100kb"})
    compressible_df = spark.range(1000).selectExpr(
        "string(id) AS key", "map(1, array_repeat(struct(repeat('x', 100)), 20)) AS m"
    )
    assert "_salt" in get_query_plan(
        lookup(skewed, session.materialize_to_parquet(compressible_df), ["key"]), capsys
    )


def test_lookup_does_not_rematerialize_stored_table(
    spark, as_if_large, skewed, labels, tmp_path
):
    labels.write.parquet(f"{tmp_path}/labels")
    joined_df = lookup(
        skewed,
        spark.read.parquet(f"{tmp_path}/labels").filter("label = 'only'"),
        ["key"],
    )
    assert all(f"{tmp_path}/labels" in path for path in joined_df.inputFiles())


def test_anti_join_is_null_safe(spark):
    df = create_df(spark, "a string, b int", [(None, None), ("", None), (None, 0)])
    assert_rows_equal(
        without_keys_of(df, df.filter("a IS NULL"), ["a", "b"]), [("", None)]
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, as_if_large, capsys
):
    df = spark.range(200_000).selectExpr(
        "string(nullif(id % 1000, 0)) AS city", "id DIV 1000 AS day"
    )
    filtered_df = bloom_filter_by_key(df, df.filter("day < 50"), ["city", "day"])
    assert (
        filtered_df.filter("day < 50").count() == 50_000
        and filtered_df.count() < 50_010
    )
    assert not re.search(
        r"SortMergeJoin|hashpartitioning\(city", get_query_plan(filtered_df, capsys)
    )


def test_range_join_matches_filtered_cross_join(spark, capsys):
    values = [step / 2 for step in range(-30, 30)] + [None, np.nan, np.inf]
    ranges = [
        (-12.0, -3.5),
        (-3.5, 0.0),
        (4.0, 4.0),
        (2.5, 14.0),
        (9.0, 1.0),
        (None, 5.0),
    ]
    values_df = create_df(spark, "x double", zip(values))
    ranges_df = create_df(spark, "low double, high double", ranges)
    joined_df = range_join(values_df, "x", ranges_df, "low", "high", bin_width=4)
    assert_rows_equal(
        joined_df,
        [
            (x, low, high)
            for x in values[:-3]
            for low, high in ranges[:-1]
            if low <= x <= high
        ],
    )
    assert not re.search("Cartesian|NestedLoop", get_query_plan(joined_df, capsys))


def test_ranks_are_consecutive_across_partitions(spark, as_if_large):
    rows = [("large" if n % 10 else None, n * 7919 % 1000) for n in range(1000)]
    df = create_df(spark, "grp string, value int", rows)
    assert_rows_equal(
        with_rank(df, [desc("value")]), [(*row, 1000 - row[1]) for row in rows]
    )
    expected_by_group = [
        (group, value, sum(g == group and v <= value for g, v in rows))
        for group, value in rows
    ]
    assert_rows_equal(with_rank(df, ["value"], by=["grp"]), expected_by_group)


def test_top_k_limits_before_shuffle_for_small_k_and_ranks_across_partitions_for_large_k(
    spark, capsys
):
    df = spark.range(3000).withColumn("grp", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(get_top_k_per_group(df, ["id"], 10, ["grp"]), capsys),
    )
    assert_rows_equal(
        get_top_k_per_group(df, ["id"], 1200, ["grp"]),
        [(n, n % 2, n // 2 + 1) for n in range(2400)],
    )


def test_quartiles_match_numpy_for_groups_spanning_partitions(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "continuous": rng.normal(size=2001),
        "few values": rng.integers(0, 4, 500).astype(float),
        "four": np.array([1.0, 2, 3, 10]),
        "one": np.array([5.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, np.nan]
    ]
    df = create_df(
        spark, "grp string, x double", [*rows, (None, 1.0), ("no values", None)]
    )
    expected = [
        (name, len(x), *np.quantile(x, [0.25, 0.5, 0.75]).tolist())
        for name, x in groups.items()
    ]
    assert_rows_equal(compute_quartiles(df, ["grp"], "x"), expected)


def test_whiskers_are_clamped_to_quartiles_and_fences_are_inclusive(spark):
    groups = {"gap": [0, 100, 100, 100], "on fence": [0.1, 0.1, 0.2, 0.3, 0.6]}
    df = create_df(
        spark,
        "grp string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    expected_stats = [
        ("gap", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1),
        ("on fence", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 0),
    ]
    assert_rows_equal(compute_box_plot_stats(df, ["grp"], "x"), expected_stats)
    assert_rows_equal(
        find_outliers(df, ["grp"], "x"), [("gap", 0.0, 37.5, 137.5, "low")]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("comfort_scores", 0),
        ("climate_scores", 0),
        ("hourly_calendar_features", 0),
        ("preference_scores", 0),
        ("triage_responses", 1),
        ("dedup_keep_last", 1),
        ("diurnal_profile", 1),
        ("score_pivot", 1),
        ("personal_trip_shortlist", 1),
        ("impute_monthly_means", 2),
        ("best_months", 4),
    ],
)
def test_plans_avoid_python_udfs_and_unnecessary_shuffles(
    spark, sample, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample), capsys)
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan
    )
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_validation_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(QUERIES["weather_alert_spells"](spark, sample), capsys)
    assert "GreaterThanOrEqual(temperature,-50.0)" in plan
    assert "extracted_at" not in plan
    assert not re.search(
        "description|pays|pression",
        get_query_plan(QUERIES["best_months"](spark, sample), capsys),
    )


def test_response_json_is_parsed_once_regardless_of_filters(spark, sample, capsys):
    plan = get_query_plan(QUERIES["geocode_cities"](spark, sample), capsys)
    assert plan.count("parseJson") == plan.count("from_json") == 1


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert session.new_work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_operator_keeps_only_scratch_tables_read_by_its_result(spark):
    input_df = session.materialize_to_parquet(spark.range(3))
    scratch_files = []

    @session.frees_scratch
    def duplicate_rows(df, fails=False):
        for _ in range(2):
            df = session.materialize_to_parquet(df.union(df))
            scratch_files.append(Path(df.inputFiles()[0].removeprefix("file://")))
        return 1 / 0 if fails else df

    result_df = duplicate_rows(input_df)
    with pytest.raises(ZeroDivisionError):
        duplicate_rows(input_df, fails=True)
    assert [path.exists() for path in scratch_files] == [False, True, False, False]
    assert (input_df.count(), result_df.count()) == (3, 12)


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(spark, monkeypatch):
    sc, checkpoint_dirs = spark.sparkContext, [None]
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="all executors share"
    ):
        patch.setattr(sc, "master", "yarn")
        session.get_shared_dir(spark)
    assert (
        session.get_shared_dir(spark)
        == session.get_shared_dir(spark)
        == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
