import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fairweather.llm.differencing import partition_by_differencing
from fairweather.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_IDS, assert_columns_preserved, documents
from tests.support import assert_rows_equal


def compute_partition_loads(sizes, n_partitions, head_start=()):
    return np.bincount(
        partition_by_differencing(sizes, n_partitions, head_start), sizes, n_partitions
    )


def reference_karmarkar_karp(sizes, n_partitions):
    """Return the sorted partition loads from textbook Karmarkar-Karp differencing on full-length tuples."""
    partials = [
        ([0] * (n_partitions - 1) + [size], index) for index, size in enumerate(sizes)
    ]
    while len(partials) > 1:
        partials.sort(key=lambda entry: (entry[0][0] - entry[0][-1], entry[1]))
        (first, index), (second, _), *partials = partials
        partials.append(
            (sorted(map(sum, zip(first, reversed(second), strict=True))), index)
        )
    return partials[0][0]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=40), st.integers(1, 9))
def test_differencing_matches_reference_karmarkar_karp(sizes, n_partitions):
    assert sorted(
        compute_partition_loads(sizes, n_partitions)
    ) == reference_karmarkar_karp(sizes, n_partitions)


def test_differencing_outperforms_greedy_largest_first():
    # Greedily assigning each item to the least loaded partition would give loads of 17 and 13.
    assert sorted(compute_partition_loads([8, 7, 6, 5, 4], 2)) == [14, 16]


def test_differencing_balances_initial_loads():
    assert (
        compute_partition_loads([1] * 20, 3, head_start=[0, 10, 3]) + [0, 10, 3]
    ).tolist() == [11, 11, 11]


def shard_bytes(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        sizes[row.shard] += row.size
        assert row.size == len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(sizes.values())


@pytest.mark.parametrize(("n_copies", "n_balanced"), [(200, 4), (2000, 3)])
def test_shards_are_balanced_around_large_duplicate_group(
    spark, as_if_large, n_copies, n_balanced
):
    rng = random.Random(0)
    texts = [f"{n} " + "é" * rng.randrange(200) for n in range(1500)] + [
        "copy " * 60
    ] * n_copies
    docs = documents(spark, enumerate(texts))
    rows = assign_shards(docs, 4, groups_per_shard=64).collect()
    balanced_sizes = shard_bytes(rows)[:n_balanced]
    assert (
        len(rows) == len(texts)
        and balanced_sizes[-1] - balanced_sizes[0] < 0.001 * balanced_sizes[0]
    )
    assert_rows_equal(assign_shards(docs.repartition(3), 4, groups_per_shard=64), rows)


def test_assign_shards_handles_edge_case_rows(odd):
    sharded_df = assign_shards(odd, 3)
    assert_rows_equal(sharded_df.select("doc_id"), EDGE_CASE_IDS)
    assert len(shard_bytes(sharded_df.collect())) == 3
    assert_columns_preserved(odd, sharded_df, "size", "shard", "slot")


def test_assign_shards_accepts_custom_size_and_group_columns(odd):
    sharded_df = assign_shards(odd, 2, size=col("n_chars"), group=col("source"))
    assert_rows_equal(
        sharded_df.groupBy("shard").sum("size").drop("shard"), [(13,), (6,)]
    )


def test_empty_input_returns_no_rows(empty):
    assert assign_shards(empty, 8).isEmpty()


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(documents(spark, enumerate("abcdef")), f"{tmp_path}/out", 3)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/shard=1").select("slot"), [(0,), (1,)]
    )


def test_write_shards_handles_edge_case_rows_and_empty_input(
    spark, odd, empty, tmp_path
):
    write_shards(odd, f"{tmp_path}/odd", 3)
    written_df = spark.read.parquet(f"{tmp_path}/odd")
    assert_rows_equal(written_df.select("doc_id"), EDGE_CASE_IDS)
    assert_columns_preserved(odd, written_df, "size", "shard", "slot")
    write_shards(empty, f"{tmp_path}/empty", 3)
    assert not list(tmp_path.glob("empty/shard=*"))
