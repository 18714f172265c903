"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

This module uses only built-in Spark functions, so all data processing runs in the JVM.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    explode_outer,
    flatten,
    getbit,
    inline,
    least,
    length,
    lit,
    lower,
    lpad,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)

from fairweather.llm.documents import (
    nest_document,
    text_or_empty,
    unnest_document,
    split_words,
)
from fairweather.llm.scratch import materialize
from fairweather.operators.joins import lookup
from fairweather.session import frees_scratch

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 256
_FINGERPRINT_MASK = 2**FINGERPRINT_BITS - 1
_MAX_TERM_WEIGHT = 12


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and the 64-bit ``simhash`` of each document.

    A document's terms are its distinct lowercased words. Each term adds its weight to the bits set in its hash
    and subtracts it from the others. The weight is the term length, capped at 12: long words tend to be rare, and
    avoiding corpus statistics keeps fingerprints comparable across corpora. A bit is set if its sum is positive.

    Ties therefore leave a bit unset, and null, empty or blank text has fingerprint 0. Texts are not truncated.
    Null keys are treated as regular keys. Rows with the same keys and text are deduplicated, while different texts
    with the same keys each produce a row. No other columns are read. Empty input returns no rows.
    """
    key_names = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(*keys, text_or_empty(), xxhash64(text_or_empty())).toDF(
        *key_names, "text", "text_key"
    )
    terms = texts.withColumn(
        "term", explode_outer(array_distinct(split_words(lower("text"))))
    )
    weight = least(coalesce(length("term"), lit(0)), lit(_MAX_TERM_WEIGHT))
    weighted_hashes = terms.select(
        *key_names, "text_key", xxhash64("term").alias("hash"), weight.alias("weight")
    )
    bit_sums = (
        F.sum((2 * getbit("hash", lit(bit)) - 1) * col("weight"))
        for bit in range(FINGERPRINT_BITS)
    )
    bits = (
        shiftleft((bit_sum > 0).cast("bigint"), bit)
        for bit, bit_sum in enumerate(bit_sums)
    )
    fingerprints = weighted_hashes.groupBy(*key_names, "text_key").agg(
        reduce(lambda acc, x: acc.bitwiseOR(x), bits)
    )
    return fingerprints.drop("text_key").toDF(*keys, "simhash")


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def _to_signed_int64(mask: int) -> int:
    return mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask


def build_table_masks(fixed_mask: int, blocks: int, radius: int) -> list[int]:
    """Return the leading-bit mask of each table, for fingerprints that already match on ``fixed_mask``.

    The remaining bits are split into ``blocks`` blocks. At most ``radius`` blocks can differ, so each table excludes
    one combination of that many blocks. Masking the other blocks is equivalent to permuting them to the front.
    """
    free_bits = [
        1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1
    ]
    masks = [
        sum(
            free_bits[
                len(free_bits)
                * block
                // blocks : len(free_bits)
                * (block + 1)
                // blocks
            ]
        )
        for block in range(blocks)
    ]
    return sorted(
        {
            _to_signed_int64(_FINGERPRINT_MASK - sum(excluded))
            for excluded in combinations(masks, radius)
        }
    )


def find_neighbours(
    prints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each distinct ``simhash`` that has neighbours within ``radius`` bits, with their sorted array ``near``.

    Fingerprints are compared only within the buckets defined by ``build_table_masks``. A bucket larger than
    ``bucket_limit``, typically a large cluster of near-duplicates, is recursively split on its unmasked bits
    until it is small enough. Splitting does not lose any neighbours. Array size is bounded by the number of
    possible fingerprints within the radius: 43,744 for a radius of 3. Nulls are ignored.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS or bucket_limit < 2**radius:
        raise ValueError(
            "There must be more blocks than the radius, and a bucket must hold 2**radius fingerprints."
        )
    bucket_keys = ["mask", "leading"]
    pending = materialize(
        prints.select("simhash")
        .dropna()
        .distinct()
        .withColumn("mask", lit(0).cast("bigint"))
    )
    table_masks, results = {0: build_table_masks(0, blocks, radius)}, []
    while table_masks:
        child_masks = create_map(
            *(lit(item) for entry in table_masks.items() for item in entry)
        )
        entries = pending.withColumn(
            "mask", explode(child_masks.cast("map<bigint, array<bigint>>")[col("mask")])
        )
        entries = entries.withColumn("leading", col("simhash").bitwiseAND(col("mask")))
        entries = entries.distinct() if results else entries
        bucket_sizes = materialize(
            entries.groupBy(*bucket_keys).count().filter("count > 1")
        )
        candidates = materialize(lookup(entries, bucket_sizes, bucket_keys))
        is_oversized = col("count") > bucket_limit
        results.append(
            _find_neighbours_in_buckets(
                candidates.filter(~is_oversized).groupBy(*bucket_keys), radius
            )
        )
        pending = candidates.filter(is_oversized).select("simhash", "mask")
        # Safe to collect: there is one mask per table, regardless of the number of fingerprints.
        oversized_masks = (
            bucket_sizes.filter(is_oversized).select("mask").distinct().collect()
        )
        table_masks = {
            row.mask: build_table_masks(row.mask, radius + 1, radius)
            for row in oversized_masks
        }
    neighbours = array_sort(array_distinct(flatten(collect_list("near"))))
    return (
        reduce(lambda acc, df: acc.union(df), results)
        .groupBy("simhash")
        .agg(neighbours.alias("near"))
    )


def _find_neighbours_in_buckets(buckets: GroupedData, radius: int) -> DataFrame:
    def with_neighbours(fingerprint: Column) -> Column:
        neighbours = F.filter(
            "members", lambda other: distance(fingerprint, other).between(1, radius)
        )
        return struct(fingerprint.alias("simhash"), neighbours.alias("near"))

    bucket_members = buckets.agg(collect_list("simhash").alias("members"))
    return bucket_members.select(
        inline(
            F.filter(
                transform("members", with_neighbours), lambda x: size(x["near"]) > 0
            )
        )
    )


@frees_scratch
def with_near_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``simhash`` is within ``radius`` bits, including exact matches.

    Rows with a null fingerprint get null and are not counted as neighbours. An existing ``n_near`` column is replaced.
    """
    frequencies = materialize(prints.groupBy("simhash").agg(count("*").alias("copies")))
    neighbours = frequencies.join(
        find_neighbours(frequencies, radius, radius + 3), "simhash", "left"
    )
    contributions = neighbours.select(
        explode(array_append(coalesce("near", array()), col("simhash"))), "copies"
    )
    counts = (
        contributions.toDF("simhash", "copies")
        .groupBy("simhash")
        .agg((F.sum("copies") - 1).alias("n_near"))
    )
    return unnest_document(
        lookup(prints.select(nest_document(), "simhash"), counts, ["simhash"], "left"),
        n_near=col("n_near"),
    )
