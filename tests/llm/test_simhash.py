import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from fairweather.llm import simhash
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def signed(bits):
    return bits - 2**64 if bits >> 63 else bits


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    # Spark's xxhash64 hashes strings using XXH64 with seed 42.
    terms = [
        (xxhash.xxh64_intdigest(term.encode(), 42), len(term))
        for term in set(brute_force.split_words(text.lower()))
    ]
    votes = (
        sum(
            min(length, 12) * (1 if term_hash >> bit & 1 else -1)
            for term_hash, length in terms
        )
        for bit in range(64)
    )
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints():
    """Generate a dense cluster of near-duplicate fingerprints, plus scattered pairs at Hamming distances 0 to 5."""
    rng = random.Random(0)

    def flip_random_bits(bits, positions, n_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    centre = rng.getrandbits(64) | 1 << 63
    variable_positions = [*rng.sample(range(63), 11), 63]
    fingerprints = [
        flip_random_bits(centre, variable_positions, rng.randrange(5))
        for _ in range(250)
    ]
    for n in range(120):
        fingerprints += [
            bits := rng.getrandbits(64),
            flip_random_bits(bits, range(64), n % 6),
        ]
    return list(map(signed, fingerprints))


def test_fingerprints_match_reference_on_edge_case_rows(odd):
    expected = {
        (doc_id, text or ""): reference_simhash(text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert_rows_equal(
        simhash.compute_fingerprints(odd),
        [(doc_id, bits) for (doc_id, _), bits in expected.items()],
    )


def test_near_duplicates_are_more_similar_than_unrelated_texts(spark):
    text = generate_text(0, 400)
    fingerprints_df = simhash.compute_fingerprints(
        documents(
            spark,
            enumerate(
                [
                    text.upper(),
                    replace_random_words(text, 0, 3),
                    generate_text(1, 400, "bb"),
                ]
            ),
        )
    )
    similarity_df = fingerprints_df.orderBy("doc_id").select(
        simhash.hamming_similarity(col("simhash"), lit(reference_simhash(text)))
    )
    (same,), (near,), (unrelated,) = similarity_df.collect()
    assert same == 1 and near > 0.9 and unrelated < 0.7


@pytest.mark.parametrize(
    ("radius", "blocks", "bucket_limit"),
    [(3, 6, 256), (3, 4, 40), (1, 3, 30), (0, 1, 256)],
)
def test_find_neighbours_returns_exactly_the_fingerprints_within_radius(
    spark, radius, blocks, bucket_limit
):
    fingerprints = make_clustered_fingerprints()
    expected = {
        query: sorted(
            other
            for other in set(fingerprints)
            if 0 < hamming_distance(query, other) <= radius
        )
        for query in fingerprints
    }
    fingerprints_df = create_df(
        spark, "simhash bigint", [(bits,) for bits in [*fingerprints, None]]
    )
    neighbours_df = simhash.find_neighbours(
        fingerprints_df, radius, blocks, bucket_limit
    )
    assert_rows_equal(
        neighbours_df,
        [(query, neighbours) for query, neighbours in expected.items() if neighbours],
    )


def test_near_counts_include_identical_fingerprints(spark):
    fingerprints = make_clustered_fingerprints()
    counts_df = simhash.with_near_counts(
        create_df(spark, "simhash bigint", [(bits,) for bits in fingerprints])
    )
    assert_rows_equal(
        counts_df,
        [
            (
                query,
                sum(hamming_distance(query, other) <= 3 for other in fingerprints) - 1,
            )
            for query in fingerprints
        ],
    )


def test_empty_input_returns_no_rows(empty):
    assert simhash.with_near_counts(simhash.compute_fingerprints(empty)).isEmpty()


def test_fingerprint_plan_has_one_shuffle_and_no_python_udfs(odd, capsys):
    simhash.compute_fingerprints(odd).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_near_counts_propagate_nulls_and_overwrite_existing_column(spark):
    fingerprints_df = create_df(
        spark,
        "simhash bigint, n_near string",
        [(bits, "extra") for bits in (0, 0, 1, None, None)],
    )
    assert_rows_equal(
        simhash.with_near_counts(fingerprints_df),
        [(0, 2), (0, 2), (1, 2), (None, None), (None, None)],
    )
