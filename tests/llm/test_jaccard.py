import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairweather.llm import buckets, jaccard, shingle_sets
from fairweather.llm.components import connected_components
from fairweather.llm.jaccard import JaccardJoin, overlap_upper_bound
from fairweather.session import get_shared_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    articles_with_footers,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def make_near_duplicate_texts():
    """Generate exact duplicates, near-duplicates above and below the threshold, a chain of versions, and very short texts."""
    rng = random.Random(1)
    texts = [
        replace_random_words(
            generate_text(n % 6, 40 + 30 * (n % 6)), n, rng.randrange(5)
        )
        for n in range(150)
    ]
    texts += [numbered_words(8 * step, 8 * step + 100) for step in range(12)]
    texts += [
        "One Two",
        "one\ttwo\n",
        "two one",
        "É a",
        "é a",
        "a b c d e",
        "a b c d",
        None,
        "",
        " ",
    ]
    texts += ["x " * 9, "x " * 5, "x x x x", "no break here", "no break here"]
    return dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("percent", "width", "fan_out"), [(80, 5, 3), (45, 2, 6)])
def test_components_match_brute_force(
    spark, as_if_large, monkeypatch, percent, width, fan_out
):
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(shingle_sets, "_BLOCK_BYTES", 10_000)
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 16_000)
    texts = make_near_duplicate_texts()
    component_ids = brute_force.components(
        texts, brute_force.links(texts, percent, width)
    )
    expected = [
        (n, len(brute_force.build_shingles(text, width)), component_ids[n])
        for n, text in texts.items()
    ]
    assert_rows_equal(
        JaccardJoin(documents(spark, texts), percent, width).components(), expected
    )


def test_short_document_does_not_mask_group_links_in_any_row_order(spark):
    texts = articles_with_footers()
    component_ids = brute_force.components(texts, brute_force.links(texts))
    assert component_ids == {n: n - n % 3 for n in texts}
    assert_rows_equal(
        JaccardJoin(documents(spark, texts)).components().drop("n_shingles"),
        component_ids.items(),
    )


def test_pairs_and_memberships_cover_all_links(spark):
    texts = make_near_duplicate_texts()
    links = brute_force.links(texts)
    join = JaccardJoin(documents(spark, texts))
    set_ids = brute_force.components(
        texts, (pair for pair, similarity in links.items() if similarity == 1)
    )
    assert_rows_equal(join.memberships(), set_ids.items())
    expected_pairs = {
        (*sorted(map(set_ids.get, pair)), similarity)
        for pair, similarity in links.items()
        if similarity < 1
    }
    assert_rows_equal(join.pairs(), expected_pairs)
    degrees = Counter(endpoint for pair in links for endpoint in pair)
    assert_rows_equal(
        join.link_counts(), [(doc_id, degrees[doc_id]) for doc_id in texts]
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        numbered_words(0, 44),
        numbered_words(0, 54),
        numbered_words(100, 143),
        numbered_words(100, 154),
    ]
    assert_rows_equal(
        JaccardJoin(documents(spark, enumerate(texts))).pairs(), [(0, 1, 0.8)]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verified = JaccardJoin._verified
    compared_pairs = []

    def spy_verified(join, candidates_df):
        compared_pairs.extend(candidates_df.select("left", "right").collect())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    docs_df = documents(
        spark,
        {n: replace_random_words(generate_text(0, 300), n, 2) for n in range(600)},
    )
    assert {
        row.component_id for row in JaccardJoin(docs_df).components().collect()
    } == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 20 * 600


def test_shingle_sets_of_templated_pages_are_shuffled_once_per_tile(spark, monkeypatch):
    rng = random.Random(0)
    original_in_cells = jaccard._in_cells
    counts = []

    def generate_page():
        return " ".join(
            f"w{n}{rng.choice('ab') if n % 7 == 0 and n < 280 else ''}"
            for n in range(300)
        )

    def spy_in_cells(pairs_df):
        assigned_df, n_cells = original_in_cells(pairs_df)
        counts.append(
            (
                assigned_df.count(),
                assigned_df.select("cell", jaccard._explode_endpoints())
                .distinct()
                .count(),
            )
        )
        return assigned_df, n_cells

    monkeypatch.setattr(jaccard, "_in_cells", spy_in_cells)
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    components_df = JaccardJoin(
        documents(spark, {n: generate_page() for n in range(600)})
    ).components()
    assert len(set(shared_dir.glob("table-*")) - existing_paths) <= 3
    assert components_df.filter("doc_id != component_id").isEmpty()
    n_pairs, n_shuffled_sets = map(sum, zip(*counts, strict=True))
    assert n_pairs > 100_000 and n_shuffled_sets < n_pairs / 20


def test_shared_shingles_are_sorted_by_ascending_frequency(spark):
    docs_df = documents(
        spark, enumerate(["all some mine", "some all", "all", "all other words"])
    )
    sets = {
        row.doc_id: row.shared
        for row in shingle_sets.build_shingle_sets(
            docs_df, 1, min_shared_percent=50
        ).collect()
    }
    [most_frequent] = sets[2]
    assert sets[0] == sets[1] == [min(sets[0]), most_frequent] and sets[3] == []


def test_build_shingle_sets_uses_two_shuffles(spark, capsys):
    shingle_sets.build_shingle_sets(documents(spark, {1: "one text"}), 5).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_filter_gives_low_bound_for_disjoint_ranges():
    assert overlap_upper_bound(np.arange(100), np.arange(100, 200)) < 25


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((n, 300) for n in range(200, 300)),
        (7, 7),
        (200, 300),
    ]
    component_ids = brute_force.components([*range(100), *range(200, 301)], edges)
    actual_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (None, 5)])
    )
    assert_rows_equal(
        actual_df,
        [
            (node, component_id)
            for node, component_id in component_ids.items()
            if node != component_id
        ],
    )


def test_handles_edge_case_rows(odd):
    join = JaccardJoin(odd)
    singletons = [
        (doc_id, doc_id) for doc_id in (1, 2, 3, 4, 6, 6, None, None, -(2**63))
    ]
    assert_rows_equal(
        join.components().drop("n_shingles"), [*singletons, (5, 5), (5, 5), (None, 5)]
    )
    deduplicated_df = join.deduplicated()
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [row[:1] for row in [*singletons, (5, 5)]]
    )
    assert_columns_preserved(odd, deduplicated_df)


def test_blank_texts_are_not_linked(spark):
    assert_rows_equal(
        JaccardJoin(documents(spark, {1: None, 2: "", 3: ""})).components(),
        [(n, 0, n) for n in (1, 2, 3)],
    )


def test_empty_input_returns_no_rows(empty):
    join = JaccardJoin(empty)
    assert join.components().isEmpty() and join.pairs().isEmpty()
