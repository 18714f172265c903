"""Tests for benchmark decontamination. All benchmark items and contaminated documents are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from fairweather.llm import automaton, decontamination
from fairweather.llm.automaton import SuffixAutomaton
from fairweather.llm.decontamination import LeakThresholds, mark_leaks, remove_leaks
from tests.llm import brute_force
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_ROW,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "removed", "items")
QUESTION = "Which of the seven towns by the lake has 12 sunny months?"
SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=25)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(SYMBOL_LISTS, max_size=5), SYMBOL_LISTS)
def test_automaton_finds_longest_match_at_each_position(sequences, stream):
    sequences = [*sequences, [0], [1], [2]]
    substrings = {
        tuple(seq[start:stop])
        for seq in sequences
        for stop in range(len(seq) + 1)
        for start in range(stop)
    }
    suffix_automaton = SuffixAutomaton.of(sequences)
    _, lengths = suffix_automaton.matches(
        np.array(stream, int), np.array([0]), np.array([len(stream)]), reach=25
    )
    stops = range(1, len(stream) + 1)
    assert lengths.tolist() == [
        sum(tuple(stream[start:stop]) in substrings for start in range(stop))
        for stop in stops
    ]
    assert len(suffix_automaton.links) <= 2 * sum(map(len, sequences))


@pytest.mark.parametrize(
    ("limits", "part_bytes"),
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(), 400),
        (LeakThresholds(), 100),
        (LeakThresholds(length=7, percent=60), 1 << 20),
    ],
    ids=["one part", "several parts", "several scans", "other limits"],
)
def test_leaks_match_brute_force_regardless_of_partitioning(
    spark, as_if_large, monkeypatch, limits, part_bytes
):
    monkeypatch.setattr(automaton, "_LANE", 7)
    monkeypatch.setattr(decontamination, "_SLICE_BYTES", 600)
    rng = random.Random(0)

    def generate_random_text(n_words, words):
        return "".join(
            rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [
        (n, generate_random_text(n_words, ["a", "B7", "é"]))
        for n, n_words in enumerate([4, 6, 9, 10, 11, *[40] * 8])
    ]
    texts = [
        generate_random_text(rng.randrange(150), ["A", "b7", "é"] * 9 + ["É"])
        for _ in range(60)
    ]
    texts += [
        f"{texts[n]}{rng.choice(items)[1][n:]}{rng.choice(items)[1]}" for n in range(30)
    ]
    marked_df = mark_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, items),
        limits,
        part_bytes,
    )
    actual = marked_df.orderBy("doc_id").select(*RESULT_COLUMNS).collect()
    assert list(map(tuple, actual)) == brute_force.find_contamination(
        texts, items, limits.length, limits.percent
    )


def test_matches_respect_document_and_item_boundaries_and_report_all_matching_items(
    spark,
):
    items = [
        (9, QUESTION),
        (10, f"Second round: {QUESTION}"),
        (3, "one two three"),
        (4, "four five six"),
    ]
    texts = {
        1: QUESTION.upper(),
        2: QUESTION[:25],
        3: QUESTION[25:],
        4: "two three four five",
    }
    marked_df = mark_leaks(
        documents(spark, texts).coalesce(1), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert_rows_equal(
        marked_df.filter("n_hit > 0").select("doc_id", "n_hit", "items"),
        [(1, 12, ["10", "9"])],
    )


def test_remove_leaks_strips_spans_and_drops_mostly_contaminated_documents(spark):
    clean_text = generate_text(0, 30, "bb")
    docs_df = documents(
        spark,
        {
            1: clean_text,
            2: f"{clean_text} {QUESTION} Fin",
            3: f"Quiz: {QUESTION}",
            4: None,
            5: "",
        },
    )
    cleaned_df = remove_leaks(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (1, clean_text, len(clean_text)),
        (2, f"{clean_text} ? Fin", len(clean_text) + 6),
        (4, None, 0),
        (5, "", 0),
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_documents_are_scanned_once_without_shuffle(spark, capsys):
    remove_leaks(
        documents(spark, {1: QUESTION}),
        create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("part_bytes", [1 << 20, 200, 40])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, odd, part_bytes):
    items = [
        (1, None),
        (2, " ?"),
        (None, "12 34"),
        *[(3, DUPLICATE_ROW[1][:200])] * 2,
        (3, generate_text(3, 20)),
        (None, None),
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items).withColumn(
        "doc_id", lit(0)
    )
    marked_df = mark_leaks(odd, benchmark_df, part_bytes=part_bytes)
    expected = brute_force.find_contamination([row[1] for row in EDGE_CASE_ROWS], items)
    actual = [
        (*row[:3], list(map(tuple, row.removed)), row[4])
        for row in marked_df.select("doc_id", *RESULT_COLUMNS).collect()
    ]
    assert_rows_equal(
        actual,
        [(row[0], *leaks) for row, leaks in zip(EDGE_CASE_ROWS, expected, strict=True)],
    )
    assert_columns_preserved(odd, marked_df, *RESULT_COLUMNS)
    assert_columns_preserved(odd, remove_leaks(odd, benchmark_df))


def test_huge_text_with_invalid_utf8_is_fully_scanned(spark):
    # Prepend synthetic bytes that are not valid UTF-8.
    text_col = concat(lit(b"\xff ").cast("string"), "text")
    docs_df = documents(spark, {1: HUGE_TEXT + QUESTION}).withColumn("text", text_col)
    marked_df = mark_leaks(
        docs_df,
        create_df(
            spark, BENCHMARK_SCHEMA, [(1, QUESTION), (2, generate_text(5, 1000))]
        ),
    )
    assert_rows_equal(
        marked_df.select("n_words", "n_hit", "items"),
        [(1_200_013, 100_012, ["1", "2"])],
    )


def test_handles_empty_documents_or_benchmark(spark, empty):
    assert remove_leaks(
        empty, create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
    marked_df = mark_leaks(
        documents(spark, {1: QUESTION}), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows_equal(marked_df.select(*RESULT_COLUMNS), [(12, 0, [], [])])
