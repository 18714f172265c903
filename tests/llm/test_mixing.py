from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from fairweather.llm.documents import DOCUMENTS_SCHEMA
from fairweather.llm.mixing import (
    Mixture,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.llm.corpus import EDGE_CASE_IDS, assert_columns_preserved
from tests.support import assert_rows_equal, create_df

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, sizes_by_source):
    texts = [
        (source, "word " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "aa", source, 0) for n, (source, text) in enumerate(texts)],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, {source: [1, 1] for source in (None, "b", "a10", "a2", "B")}
    )
    assert_rows_equal(
        assign_cyclic_weights(docs),
        [("B", 1.0), ("a10", 2.0), ("a2", 3.0), ("b", 1.0), (None, 2.0)],
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1000, [30, 360, 610, 0]), (9000, [30, 360, 3000, 0]), (0, [0] * 4)],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, targets
):
    sources = [(10, 1.0), (120, 1.0), (1000, 1.0), (50, 0.0)]
    targets_df = compute_source_targets(
        create_df(spark, "source_size bigint, weight double", sources),
        budget,
        max_epochs=3,
    )
    assert_rows_equal(
        targets_df,
        [
            (*source, float(target))
            for source, target in zip(sources, targets, strict=True)
        ],
    )


def test_source_targets_are_filled_with_full_epochs_first(spark, as_if_large):
    docs = make_corpus(
        spark, {"hot": [5, 20, 11] * 300, "rare": [8] * 10, None: [3, 17] * 200}
    )
    mixture = Mixture(docs, assign_cyclic_weights(docs))
    plan_rows = mixture.plan().collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    # The budget is 14,880 words. The rare source is capped at 240, and the other two split the remainder 1:3.
    for source, target, copies in (
        ("hot", 3660, {0, 1}),
        ("rare", 240, {3}),
        (None, 10980, {2, 3}),
    ):
        rows = rows_by_source[source]
        assert {row.target for row in rows} == {target} and {
            row.copies for row in rows
        } == copies
        assert abs(sum(row.size * row.copies for row in rows) - target) <= 10
    mixed_df = mixture.documents().select("doc_id", "epoch")
    assert_rows_equal(
        mixed_df,
        [(row.doc_id, epoch) for row in plan_rows for epoch in range(row.copies)],
    )
    assert_rows_equal(
        Mixture(docs.repartition(3), assign_cyclic_weights(docs)).plan(), plan_rows
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = make_corpus(spark, {"web": [1] * 20_000})
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    plan_df = Mixture(
        docs,
        create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]),
        share=0.05,
        quality=quality,
    ).plan()
    sample_counts = Counter(
        row.doc_id % 2 for row in plan_df.filter("copies = 1").collect()
    )
    assert sample_counts.total() == 1000 and 700 < sample_counts[0] < 790


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(1, "word", "aa", "web", 4)] * 10)
    mixture = Mixture(docs, create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]), share=1.3)
    assert_rows_equal(
        mixture.documents().select("doc_id", "epoch"),
        [(1, epoch) for epoch in range(13)],
    )


def test_texts_are_shuffled_once_when_counts_exceed_broadcast_threshold(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    Mixture(
        make_corpus(spark, {"web": [1] * 5_000}),
        create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]),
    ).documents().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_handles_edge_case_rows(spark, odd):
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("web", 1.0), (None, 1.0), ("", float("nan"))]
    )
    mixture = Mixture(odd, weights_df, quality=when(col("doc_id") == 5, float("nan")))
    plan_df = mixture.plan()
    assert_rows_equal(plan_df.select("doc_id"), EDGE_CASE_IDS)
    assert_rows_equal(
        plan_df.select("source", "copies").distinct(),
        [("web", 3), (None, 3), ("", 0), ("books", 0)],
    )
    mixed_df = mixture.documents()
    assert mixed_df.filter("doc_id = 5").count() == 6
    assert_columns_preserved(odd, mixed_df, "epoch")


def test_empty_input_returns_empty_mixture(empty):
    mixture = Mixture(empty, assign_cyclic_weights(empty))
    assert mixture.plan().isEmpty() and mixture.documents().isEmpty()
