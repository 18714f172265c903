"""Tests for spelling variant detection. All words and misspellings are synthetic test data."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairweather.llm import count_trie, spelling
from fairweather.llm.count_trie import CountTrie, count_letter_groups
from fairweather.llm.scratch import materialize
from fairweather.llm.spelling import find_near_pairs, spelling_variants, count_words
from tests.llm import brute_force
from tests.llm.corpus import HUGE_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, create_df


def stage_word_counts(spark, words):
    return materialize(
        create_df(spark, "word string, n bigint", [(word, 2) for word in words])
    )


def reference_word_counts(texts, min_length, min_count):
    counts = Counter(
        token for text in texts for token in brute_force.extract_alpha_tokens(text)
    )
    return {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abcqé", min_size=1, max_size=10), min_size=1, max_size=30))
def test_trie_search_returns_exactly_the_candidates_within_edit_budget(words):
    counts = count_letter_groups(
        np.array([*map(ord, "".join(words))]), np.array([*map(len, words)])
    )
    word_ids = np.arange(len(words))
    zeros = np.zeros(len(words), int)
    batches = CountTrie(zeros, counts, word_ids).candidates(word_ids, zeros)
    candidate_pairs = [
        pair
        for query_ids, candidate_ids, _ in batches
        for pair in zip(query_ids, candidate_ids, strict=True)
    ]

    def get_count_deltas(query_id, candidate_id):
        return [
            delta for delta in counts[:, candidate_id] - counts[:, query_id] if delta
        ]

    assert sorted(candidate_pairs) == [
        (a, b)
        for a in word_ids
        for b in word_ids
        if get_count_deltas(a, b) in ([], [-1], [-1, 1])
    ]


@pytest.mark.parametrize(("shortest", "node_words"), [(7, 10**6), (7, 25), (1, 60)])
def test_each_near_pair_is_found_once_regardless_of_trie_partitioning(
    spark, as_if_large, monkeypatch, shortest, node_words
):
    monkeypatch.setattr(count_trie, "_AT_ONCE", 100)
    rng = random.Random(shortest)
    # "a" and "q" share a letter group, and runs of "a" exceed the per-group count cap.
    words = {
        "".join(rng.choices("aaaaaaqb😀", k=rng.randint(shortest, shortest + 3)))
        for _ in range(500)
    }
    words |= {"a" * length for length in range(shortest, 14)}
    actual = [
        sorted(pair[::2])
        for pair in find_near_pairs(
            stage_word_counts(spark, words), node_words
        ).collect()
    ]
    expected = [
        pair
        for pair in combinations(sorted(words), 2)
        if brute_force.is_one_edit_apart(*pair)
    ]
    assert len(expected) > 300
    assert_rows_equal(actual, expected)


def test_anagrams_with_same_prefix_and_suffix_are_split_across_tiles(spark):
    anagrams = [f"pre{''.join(letters)}fix" for letters in permutations("klmno")]
    node_sizes_df = (
        spelling._assign_subtries(
            stage_word_counts(spark, anagrams), anchor=3, node_words=20
        )
        .groupBy("node")
        .count()
    )
    assert max(size for _, size in node_sizes_df.collect()) <= 60


def test_canonical_forms_require_10x_frequency_and_resolve_to_a_root(spark):
    chain_counts = {
        "abcdefgh": 2,
        "abcdefg": 20,
        "abcdefx": 200,
        "bbcdefx": 2000,
        "bbcdefxy": 20_000,
    }
    tied_counts = {"weathor": 2, "weather": 20, "weathér": 20}
    counts = {**chain_counts, **tied_counts, "closest": 2, "closesx": 19, "lonesome": 2}
    text = (
        " ".join(f"{word} " * n for word, n in counts.items()) + " weathur short short"
    )
    groups = spelling_variants(documents(spark, {1: text})).collect()
    assert_rows_equal(groups, brute_force.group_spelling_variants(counts))
    assert {row.root for row in groups if row.word in chain_counts} == {"bbcdefxy"}
    assert ("weathor", "weather", "weather", 2, 2, 20) in groups
    assert ("closest", None, "closest", 2, 1, None) in groups


def test_count_words_lowercases_only_ascii_and_splits_on_unsupported_characters(spark):
    docs = documents(
        spark, {1: "ÉCLAIRER Éclairer,éclairer9éclairer œclairers_clairers"}
    )
    assert_rows_equal(
        count_words(docs), [("Éclairer", 2), ("éclairer", 2), ("clairers", 2)]
    )


def test_handles_edge_case_rows(odd):
    counts = reference_word_counts(
        [row[1] for row in EDGE_CASE_ROWS], min_length=12, min_count=2
    )
    assert_rows_equal(
        spelling_variants(odd, min_length=12, ratio=2),
        brute_force.group_spelling_variants(counts, ratio=2),
    )


def test_very_long_texts_and_words_are_not_truncated(spark):
    word = "ab" * 500_000
    texts = [HUGE_TEXT, f"{word} {word[:-9]}{word[-8:]} {word[1:]}x " * 2]
    groups = spelling_variants(documents(spark, enumerate(texts))).collect()
    assert {row.word: row.n for row in groups} == reference_word_counts(
        texts, min_length=7, min_count=2
    )
    assert sorted(row.n_near for row in groups if len(row.word) > 100) == [0, 1, 1]


def test_empty_input_returns_no_rows_and_ratio_allowing_cycles_is_rejected(empty):
    assert spelling_variants(empty).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        spelling_variants(empty, ratio=1)
