import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairweather.llm import buckets, suffix_runs
from fairweather.llm.multikey import rank_strings
from fairweather.llm.ragged import lengths_to_row_ids, ranges, sliding_uint64_view
from fairweather.llm.suffix_dedup import (
    retained_bytes,
    retained_text,
    mark_repeats,
    remove_repeats,
)
from fairweather.llm.suffix_runs import SuffixOrder
from fairweather.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    DUPLICATE_ROW,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=20, max_size=120).map(bytes),
    st.integers(0, 20),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, length):
    starts = np.arange(len(data) - length)
    keys = [(start % 2, data[start : start + length]) for start in starts]
    ranks = rank_strings(
        sliding_uint64_view(np.frombuffer(data, np.uint8), ">u8"),
        starts,
        length,
        starts % 2,
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def make_repetitive_texts():
    """Build texts with exact and near duplicates, a shared passage, self-repeats and a cross-document match."""
    rng = random.Random(2)
    passage = generate_text(99, 30, "cc")
    texts = [
        replace_random_words(generate_text(n % 5, 80, "bb"), n, n % 4)
        for n in range(30)
    ]
    texts += [
        f"{generate_text(n, n % 9)} {passage[n % 7 :]} {generate_text(-n, 3, 'cc')}"
        for n in range(100, 160)
    ]
    texts += [
        "a" * 5000,
        "a" * 100,
        "a" * 99,
        "ab" * 300,
        "\0" * 250,
        "é" * 120,
        "".join(rng.choices("ab", k=3000)),
    ]
    full_text = generate_text(7, 25)[:150]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)) | {
        600: full_text[:75],
        601: full_text[75:],
        602: full_text,
    }


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 10**6), (100, 400), (13, 1500), (1, 5000)]
)
def test_repeated_spans_match_brute_force(
    spark, as_if_large, monkeypatch, length, bucket_suffixes
):
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_TASK", 8000)
    monkeypatch.setattr(buckets, "FAN_OUT", 7)
    monkeypatch.setattr(suffix_runs, "_SCAN_BYTES", 700)
    monkeypatch.setattr(suffix_runs, "_RUN_BYTES", 5000)
    monkeypatch.setattr(suffix_runs, "_SUFFIXES_AT_ONCE", 1000)
    texts = dict(sorted(make_repetitive_texts().items()))
    data = [text.encode() for text in texts.values()]
    marked_df = mark_repeats(
        documents(spark, make_repetitive_texts()), length, bucket_suffixes
    )
    rows = (
        marked_df.select("removed", retained_bytes(), retained_text())
        .orderBy("doc_id")
        .collect()
    )
    for row, doc_bytes, spans in zip(
        rows, data, brute_force.find_repeated_spans(data, length), strict=True
    ):
        chunks = brute_force.slices_outside_spans(doc_bytes, spans)
        assert tuple(row) == (
            spans,
            b"".join(chunks),
            "".join(chunk.decode(errors="ignore") for chunk in chunks),
        )


def test_duplicate_suffixes_are_distributed_across_buckets():
    order, n_docs = SuffixOrder(100), 90
    docs = pa.record_batch(
        {
            "id_key": range(n_docs),
            "text_key": [0] * n_docs,
            "text": [generate_text(0, 30)[:100]] * n_docs,
        }
    )
    [runs] = order.cut(docs)
    counts = runs.records["count"]
    splitters = np.sort(
        order.keys(runs.part(lengths_to_row_ids(counts), ranges(0, counts), 1))
    )[29:60:30].copy()
    _, bucket_ids = order.route(runs, splitters, splitters.view(order.key)["token"])
    assert np.bincount(bucket_ids).tolist() == [30, 30, 30]


def test_large_span_table_is_not_broadcast_despite_small_disk_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_UNPACKING", 1e-6)
    marked_df = mark_repeats(documents(spark, dict.fromkeys(range(3), "x" * 100)))
    marked_df.explain()
    assert re.search(r"SortMergeJoin .*_salt", capsys.readouterr().out)
    assert_rows_equal(
        marked_df.select("doc_id", "removed.stop"), [(0, []), (1, [100]), (2, [100])]
    )


def test_remove_repeats_keeps_first_occurrence_and_drops_emptied_documents(spark):
    passage = generate_text(0, 60)
    docs_df = documents(
        spark,
        {1: passage, 2: f"Before|{passage}|after", 3: f"{passage}\n", 4: None, 5: " "},
    )
    expected = [
        (1, passage, len(passage)),
        (2, "Before||after", 13),
        (4, None, 0),
        (5, " ", 1),
    ]
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_handles_edge_case_rows(odd, as_if_large):
    marked_df = mark_repeats(odd)
    assert_rows_equal(marked_df.select("doc_id"), EDGE_CASE_IDS)
    duplicates_df = marked_df.filter("size(removed) > 0")
    assert_rows_equal(
        duplicates_df.select("doc_id", "removed.stop"),
        [(None, [len(DUPLICATE_ROW[1])])],
    )
    assert_columns_preserved(odd, marked_df, "removed")
    assert_columns_preserved(odd, remove_repeats(odd))


def test_handles_corpus_too_small_for_splitters(spark):
    marked_df = mark_repeats(documents(spark, {1: "x" * 100, 2: "x" * 100}))
    assert_rows_equal(marked_df.select("doc_id", "removed.stop"), [(1, []), (2, [100])])


def test_empty_input_returns_no_rows(empty):
    assert remove_repeats(empty).isEmpty()
