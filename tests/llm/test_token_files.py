import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fairweather.llm import tokens
from fairweather.llm.huffman import HuffmanCode, compute_code_lengths
from fairweather.llm.ragged import lengths_to_offsets
from fairweather.llm.token_files import TokenFiles
from fairweather.llm.tokens import Vocabulary, tokenize, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal

thorough_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_token_boundary_texts():
    """Build random texts from fragments whose token IDs could change when the text is split at word boundaries."""
    fragments = [
        *" " * 6,
        *"\n\t\r\0\x1c.,.,'!_9²×÷éàßªÿĀд中😀\u0085  ́",
        "'s",
        "'ll",
        "the",
        "Word",
    ]
    rng = random.Random(0)
    return dict(
        enumerate(
            "".join(rng.choices([*fragments, "<|endoftext|>"], k=n % 60))
            for n in range(3000)
        )
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(
    spark, vocabulary_path, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 20_000)
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED", 500)
    texts = make_token_boundary_texts()
    tokenizer = tokens.Tokenizer.from_file(resolve_tokenizer_path(name))
    vocabulary = Vocabulary.load(spark, resolve_tokenizer_path(name), end_id=2)
    assert vocabulary.by_words == name.startswith("byte")
    actual = {
        row.doc_id: ids(row)
        for row in tokenize(documents(spark, texts), vocabulary).collect()
    }
    assert actual == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }


@thorough_settings
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, limit):
    feasible = (
        combo
        for combo in product(range(1, limit + 1), repeat=len(counts))
        if sum(0.5**n for n in combo) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert lengths @ counts == min(
        sum(n * count for n, count in zip(combo, counts, strict=True))
        for combo in feasible
    )


def test_rejects_length_limit_too_small_for_symbol_count():
    with pytest.raises(ValueError, match="room for 5"):
        compute_code_lengths(np.ones(5), 2)


def test_codes_are_canonical_and_blocks_start_at_checkpoints():
    code = HuffmanCode(np.array([9, 4, 7, 2]), np.array([3, 3, 1, 2]), block_ids=2)
    encoded = code.encode(np.array([7, 2, 4, 9, 7]), np.array([0, 5]))
    assert "".join(
        map(str, np.unpackbits(encoded.data))
    ) == "0 10 110 111 0 000000".replace(" ", "")
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([3]), np.array([0, 1]))


@thorough_settings
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=8),
    st.integers(5, 16),
    st.integers(1, 9),
)
def test_encode_decode_round_trip(docs, limit, block_ids):
    code = HuffmanCode(
        np.arange(30), compute_code_lengths(2 ** np.arange(30), limit), block_ids
    )
    flat_ids = np.array(sum(docs, []), np.uint32)
    sizes = np.array(list(map(len, docs)), np.int64)
    assert (
        code.decode(code.encode(flat_ids, lengths_to_offsets(sizes)), sizes).tolist()
        == flat_ids.tolist()
    )


def test_files_store_all_tokens_in_order_and_support_range_reads(
    spark, as_if_large, vocabulary, ids_of, tmp_path
):
    texts = {n * 37 % 101 - 50: generate_text(n, n) for n in range(101)}
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        tokenize(documents(spark, texts), vocabulary), max_code_length=10, block_ids=16
    )
    expected = {doc_id: ids_of(texts[doc_id]) for doc_id in sorted(texts)}
    starts = accumulate(map(len, expected.values()), initial=0)
    assert_rows_equal(
        [(*row[:3], ids(row)) for row in files.read().collect()],
        [
            (doc_id, start, len(token_ids), token_ids)
            for (doc_id, token_ids), start in zip(
                expected.items(), starts, strict=False
            )
        ],
    )
    parts = [pq.read_table(part) for part in sorted(tmp_path.glob("documents/part-*"))]
    assert len(parts) > 1 and [
        n for part in parts for n in part["doc_id"].to_pylist()
    ] == list(expected)

    stream = [token for token_ids in expected.values() for token in token_ids]
    assert sum(len(bits) for part in parts for bits in part["bits"].to_pylist()) < len(
        stream
    )
    for first, stop in (
        (0, 1),
        (5003, 7777),
        (len(stream) - 3, len(stream) + 9),
        (10**6, 10**7),
    ):
        rows = files.read_range(first, stop).orderBy("start").collect()
        assert [token for row in rows for token in ids(row)] == stream[first:stop]
        assert all(
            ids(row) == stream[row.start : row.start + row.n_tokens] for row in rows
        )


def test_stores_all_edge_case_rows_and_rejects_overwrite(
    spark, odd, vocabulary, ids_of, tmp_path
):
    files = TokenFiles(spark, str(tmp_path))
    files.write(tokenize(odd, vocabulary))
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(tokenize(odd.limit(1), vocabulary))
    rows = files.read().orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, ids(row)) for row in rows],
        [(row[0], ids_of(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_zero_or_one_distinct_token_id(spark, vocabulary, tmp_path, texts):
    files = TokenFiles(spark, str(tmp_path))
    files.write(tokenize(documents(spark, texts), vocabulary))
    assert {row.doc_id: ids(row) for row in files.read().collect()} == {
        doc_id: [0] for doc_id in texts
    }


@pytest.mark.parametrize(
    ("busy_id", "n_texts"),
    [(None, 300), (7, 300), (7, 1)],
    ids=["null", "shared", "repeated"],
)
def test_skewed_doc_id_is_distributed_across_files_in_order(
    spark, vocabulary, ids_of, tmp_path, busy_id, n_texts
):
    texts = [(busy_id, generate_text(n % n_texts, 5)) for n in range(300)] + [
        (n, "Other") for n in (1, 9, 2**63 - 1)
    ]
    files = TokenFiles(spark, str(tmp_path))
    files.write(tokenize(documents(spark, texts), vocabulary))
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in tmp_path.glob("documents/part-*")
        )
        < 110
    )
    rows = files.read().orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, ids(row)) for row in rows],
        [(n, ids_of(text)) for n, text in texts],
    )
    assert [row.doc_id for row in rows] == sorted(
        (n for n, _ in texts), key=lambda n: (n is None, n)
    )
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
