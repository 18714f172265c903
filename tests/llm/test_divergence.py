import pytest
from pyspark.sql.functions import lit

from fairweather.llm import divergence
from fairweather.llm.divergence import SourceAudit, count_terms
from fairweather.llm.documents import DOCUMENTS_SCHEMA
from tests.llm import brute_force
from tests.llm.corpus import HUGE_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, create_df


def test_count_terms_returns_term_and_document_frequencies_per_source(spark):
    rows = [
        (1, "Rain rain,RAIN2sun Été", "aa", "web", 0),
        (2, "été", "aa", "books", 0),
        (3, "rain\0rainy", "aa", "web", 0),
        (4, "rain", None, None, 0),
    ]
    web_counts = [("rain", 4, 2), ("rainy", 1, 1), ("sun", 1, 1), ("Été", 1, 1)]
    expected = [("aa", "web", *counts) for counts in web_counts] + [
        ("aa", "books", "été", 1, 1),
        ("", "", "rain", 1, 1),
    ]
    assert_rows_equal(
        count_terms(create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)), expected
    )


@pytest.mark.parametrize(
    ("shard_bytes", "tile_sources", "tile_terms"), [(1 << 20, 32, 8192), (1500, 2, 15)]
)
def test_report_matches_brute_force_regardless_of_partitioning(
    spark, as_if_large, monkeypatch, shard_bytes, tile_sources, tile_terms
):
    monkeypatch.setattr(divergence, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(divergence, "_TILE_SOURCES", tile_sources)
    monkeypatch.setattr(divergence, "_TILE_TERMS", tile_terms)
    sources = ["large"] * 4 + ["b", "é", "😀", "\uffff", None]
    rows = [
        (n, generate_text(n, 80, lang), lang, sources[n % 9], 0)
        for lang in ("aa", "cc")
        for n in range(45)
    ]
    duplicate_text_rows = [
        (n, generate_text(7, 30), "aa", source, 0)
        for n, source in enumerate(("twin", "other twin"))
    ]
    rows_without_terms = [
        (1, "123", "aa", "digits", 0),
        (2, "rare", "zz", "one", 0),
        (3, None, "zz", "two", 0),
    ]
    rows += [*duplicate_text_rows, *rows_without_terms, (4, "alone", None, "only", 0)]
    report = SourceAudit(create_df(spark, DOCUMENTS_SCHEMA, rows)).report().collect()
    assert_rows_equal(report, brute_force.compute_source_divergence(rows))
    assert ("zz", "one", "pair", "two", 0, 1) in report
    assert ("aa", "twin", "pair", "other twin", 0, 8) in report


def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark):
    n = 3 * 10**12 + 1
    total = 2 * 10**13 + 7
    n_terms = 10**8
    counts_df = create_df(
        spark, "n bigint, total bigint, n_terms bigint", [(n, total, n_terms)]
    )
    assert counts_df.select(divergence._smoothed_share("n", "total")).first()[
        0
    ] == 1 + 10**9 * (n + 2) // (total + 2 * n_terms)


def test_handles_edge_case_rows(odd):
    assert_rows_equal(
        SourceAudit(odd, min_documents=2).report(3),
        brute_force.compute_source_divergence(EDGE_CASE_ROWS, 2, 3),
    )


def test_huge_text_and_long_terms_are_not_truncated(spark):
    rows = [
        (1, HUGE_TEXT + "x" * 50_000, "aa", "web", 0),
        (2, f"{generate_text(1, 500)} {'x' * 50_000}", "aa", "books", 0),
    ]
    assert_rows_equal(
        SourceAudit(create_df(spark, DOCUMENTS_SCHEMA, rows), 2).report(),
        brute_force.compute_source_divergence(rows, 2),
    )


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    # Synthetic bytes that are not valid UTF-8.
    docs_df = documents(spark, {1: ""}).withColumn(
        "text", lit(b"a\xff a\xc3").cast("string")
    )
    assert_rows_equal(count_terms(docs_df).select("term", "n"), [("a\ufffd", 2)])


def test_empty_input_returns_no_rows(empty):
    assert SourceAudit(empty).report().isEmpty()
