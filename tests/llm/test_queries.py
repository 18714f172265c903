"""Tests for the built-in corpus queries and the pipeline, run against the sample documents."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from fairweather.llm import queries, queries_sql
from fairweather.llm.cli import main
from fairweather.llm.documents import DOCUMENTS_SCHEMA, read_documents
from fairweather.llm.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    HUGE_TEXT,
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    articles_with_footers,
    documents,
    generate_text,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    require_sample_dir,
)


@pytest.fixture(scope="module")
def folder():
    return require_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def crc_of(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shard_sizes_are_balanced_within_a_few_bytes(spark, folder, texts):
    shards_df = queries.balanced_shards(spark, folder)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 10


def test_near_duplicate_components_match_sql(spark, folder, database):
    assert_matches_sql(
        queries.near_duplicate_components(spark, folder),
        database,
        queries_sql.JACCARD_COMPONENTS,
    )


def test_spelling_groups_match_sql(spark, folder, database):
    assert_matches_sql(
        queries.spelling_groups(spark, folder), database, queries_sql.SPELLING_GROUPS
    )


def test_source_divergence_matches_sql(spark, folder, database):
    assert_matches_sql(
        queries.source_divergence(spark, folder),
        database,
        queries_sql.SOURCE_DIVERGENCE,
    )


def test_benchmark_leaks_match_sql(spark, folder, database):
    assert_matches_sql(
        queries.benchmark_leaks(spark, folder), database, queries_sql.BENCHMARK_LEAKS
    )


def test_source_targets_match_sql_and_sampled_word_counts_match_brute_force(
    spark, folder, database, texts
):
    mix_df = queries.source_mix(spark, folder)
    assert_matches_sql(
        mix_df.select("doc_id", "size", "source_size", "target"),
        database,
        queries_sql.SOURCE_TARGETS,
    )
    rows = mix_df.collect()
    for source, target in {(row.source, row.target) for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        sample_counts = brute_force.compute_sample_counts(
            {row.doc_id: texts[row.doc_id] for row in source_rows}, target
        )
        assert [row.taken for row in source_rows] == [
            row.size * sample_counts[row.doc_id] for row in source_rows
        ]


def test_base_signals_match_sql_and_kept_flag_agrees_with_labels(
    spark, folder, database
):
    verdicts_df = materialize(queries.quality_rule_verdicts(spark, folder))
    assert_matches_sql(verdicts_df.drop("kept"), database, queries_sql.BASE_SIGNALS)
    is_good = dict(database.sql("SELECT doc_id, quality = 1 FROM labels").fetchall())
    labelled_rows = [row for row in verdicts_df.collect() if row.doc_id in is_good]
    assert (
        np.mean(
            [
                row.kept == (is_good[row.doc_id] and not row.base_failed)
                for row in labelled_rows
            ]
        )
        > 0.99
    )


def test_packed_pieces_match_tokenizer_output(spark, folder, texts, ids_of):
    token_ids = {n: ids_of(text) for n, text in texts.items()}
    pieces = queries.packed_pieces(spark, folder).collect()
    assert all(
        row.ids_crc32
        == crc_of(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    n_tokens = sum(row.length for row in pieces)
    assert (
        n_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len({row.sequence_id for row in pieces})
    )


def test_token_file_round_trip_preserves_token_ids(spark, folder, texts, ids_of):
    token_ids = [ids_of(text, end_id=2) for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc_of, token_ids),
        strict=False,
    )
    assert_rows_equal(queries.token_file_round_trip(spark, folder), expected)


def test_repeated_passages_match_brute_force(spark, folder, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, doc_bytes, spans in zip(
        texts,
        encoded_texts,
        brute_force.find_repeated_spans(encoded_texts, 100),
        strict=True,
    ):
        retained_bytes = b"".join(brute_force.slices_outside_spans(doc_bytes, spans))
        expected.append(
            (
                doc_id,
                len(doc_bytes),
                len(doc_bytes) - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, folder, database
):
    true_languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.predicted_languages(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in true_languages],
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_quality_scores_agree_with_held_out_labels(spark, folder, database):
    is_good = dict(database.sql("SELECT doc_id, quality = 1 FROM labels").fetchall())
    rows = queries.quality_scores(spark, folder).collect()
    assert (
        np.mean(
            [row.kept == is_good[row.doc_id] for row in rows if row.doc_id in is_good]
        )
        > 0.98
    )


REPORTS = (
    queries.balanced_shards,
    queries.near_duplicate_components,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_file_round_trip,
    queries.predicted_languages,
    queries.repeated_passages,
    queries.quality_scores,
    queries.quality_rule_verdicts,
)


@pytest.mark.parametrize("report", REPORTS)
def test_report_handles_edge_case_rows_and_invalid_utf8(
    spark, odd, vocabulary_path, tmp_path, report
):
    # These synthetic bytes are not valid UTF-8, but a Parquet file can still store them.
    invalid_utf8 = concat(lit(b"\xff word \xc3" * 40).cast("string"), "text")
    docs = odd.withColumn(
        "text", when(col("doc_id") == 6, invalid_utf8).otherwise(col("text"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = report(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [
            row[:1]
            for row in rows
            if report is not queries.packed_pieces or row.start == 0
        ],
        EDGE_CASE_IDS,
    )


UNIQUE_SUFFIX = "and these last seven words come once"


@pytest.fixture(scope="module")
def huge(tmp_path_factory):
    """Return a directory where document 0 has 1,200,007 words: 12,000 repeated 100 times, then ``UNIQUE_SUFFIX``."""
    data_dir = tmp_path_factory.mktemp("huge")
    regular_rows = [
        (n, generate_text(100 + n, 80, lang), lang, "web", None)
        for n, lang in enumerate(["aa", "bb"] * 20, start=1)
    ]
    rows = [(0, HUGE_TEXT + UNIQUE_SUFFIX, None, "books", None), *regular_rows]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            queries.balanced_shards,
            {"text_crc32": zlib.crc32((HUGE_TEXT + UNIQUE_SUFFIX).encode())},
        ),
        (queries.near_duplicate_components, {"n_shingles": 12_007, "component_id": 0}),
        (queries.source_mix, {"size": 1_200_007}),
        (queries.predicted_languages, {"lang_pred": "aa"}),
        (
            queries.repeated_passages,
            {"n_removed": len(HUGE_TEXT) // 100 * 99, "n_spans": 1},
        ),
        (queries.quality_scores, {"doc_id": 0}),
    ],
)
def test_report_handles_text_exceeding_batch_size(spark, huge, report, expected):
    assert_rows_equal(
        report(spark, huge).filter("doc_id = 0").select(*expected),
        [tuple(expected.values())],
    )


def test_text_exceeding_batch_size_is_packed_and_stored_without_truncation(
    spark, huge, ids_of
):
    token_ids = ids_of(HUGE_TEXT + UNIQUE_SUFFIX)
    pieces = queries.packed_pieces(spark, huge).filter("doc_id = 0").collect()
    assert sum(row.length for row in pieces) == len(token_ids)
    assert all(
        row.ids_crc32 == crc_of(token_ids[row.start : row.start + row.length])
        for row in pieces
    )
    round_trip_df = queries.token_file_round_trip(spark, huge).filter("doc_id = 0")
    assert_rows_equal(
        round_trip_df, [(0, 0, len(token_ids), crc_of([*token_ids[:-1], 2]))]
    )


def test_cli_writes_report(spark, sample, tmp_path):
    main(["balanced_shards", sample, f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == read_documents(spark, sample).count()
    )


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
        assert (
            len(results) == 5
            or ", ".join(map(" ".join, docs.dtypes)) == DOCUMENTS_SCHEMA
        )
    return results


def test_each_pipeline_stage_produces_expected_output(spark, sample, ids_of):
    docs = read_documents(spark, sample)
    filtered, deduplicated, trimmed, mixed, pieces = run_stages(spark, docs)
    assert len(filtered) > 0.95 * docs.count()

    texts = {row.doc_id: row.text for row in filtered}
    assert {row.doc_id for row in deduplicated} == set(
        brute_force.components(texts, brute_force.links(texts)).values()
    )

    encoded_texts = {row.doc_id: row.text.encode() for row in sorted(deduplicated)}
    expected_texts = {
        doc_id: "".join(
            piece.decode(errors="ignore")
            for piece in brute_force.slices_outside_spans(doc_bytes, spans)
        )
        for (doc_id, doc_bytes), spans in zip(
            encoded_texts.items(),
            brute_force.find_repeated_spans(encoded_texts.values(), 100),
            strict=True,
        )
    }
    assert {row.doc_id: row.text for row in trimmed} == {
        n: text for n, text in expected_texts.items() if text.strip()
    }

    n_words = [
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in (trimmed, mixed)
    ]
    assert set(mixed) < set(trimmed) and 1 < max(Counter(mixed).values()) <= 3
    assert n_words[1] == pytest.approx(n_words[0], rel=0.05)
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(row.text)) for row in mixed
    )


def test_pipeline_handles_edge_case_rows(spark, odd, vocabulary_path):
    filtered, deduplicated, trimmed, mixed, pieces = run_stages(spark, odd)
    assert [len(rows) for rows in (filtered, deduplicated, trimmed)] == [7, 5, 5]
    assert (
        {row.doc_id for row in pieces}
        == {row.doc_id for row in mixed}
        == {4, 5, 6, None}
    )


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS[:3]),
        tmp_path / "documents.parquet",
    )

    def drop_first_row(spark, docs, folder):
        return docs.orderBy("doc_id").offset(1)

    def failing_stage(*_):
        raise ConnectionError("planned failure")

    def run_pipeline(*stages, folder=str(tmp_path)):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("one", "two"), stages, strict=True))
        )
        return corpus_pipeline.run_with_checkpoints(spark, folder, f"{tmp_path}/work")

    with pytest.raises(ConnectionError):
        run_pipeline(drop_first_row, failing_stage)
    assert_rows_equal(run_pipeline(failing_stage, drop_first_row), EDGE_CASE_ROWS[2:3])
    with pytest.raises(ValueError, match="holds the work on"):
        run_pipeline(failing_stage, failing_stage, folder=f"{tmp_path}/other")


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_pipeline_handles_empty_or_fully_filtered_input(
    spark, vocabulary_path, tmp_path, rows
):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_removes_near_duplicates_with_very_different_lengths(spark, tmp_path):
    texts = articles_with_footers()
    representative_ids = set(
        brute_force.components(texts, brute_force.links(texts)).values()
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(n, texts[n]) for n in representative_ids],
    )
