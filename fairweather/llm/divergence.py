"""Measure how much term usage diverges between the sources of each language.

Term counting is sort-based. Each shard of text stays in its Arrow buffer while pointers to its terms are sorted with
multikey quicksort; each run of equal terms then yields term and document frequencies per source. Only these counts
are shuffled. Sources are compared in tiles of a few sources by a few thousand terms, so neither a large source nor a
language with many sources or terms has to fit in a single task. All arithmetic uses integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    signum,
    when,
    xxhash64,
)

from fairweather.llm.documents import valid_utf8_text
from fairweather.llm.multikey import rank_strings
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    gather_ranges,
    lengths_to_row_ids,
    rebatch_by_bytes,
    find_run_offsets,
    sliding_uint64_view,
)
from fairweather.llm.scratch import materialize
from fairweather.llm.terms import find_terms
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import get_top_k_per_group

# Fixed-point scale for term shares, and the additive smoothing constant applied to every term count.
WHOLE, SMOOTHING = 10**9, 2
_SHARD_BYTES = 4 << 20
_TILE_SOURCES, _TILE_TERMS = 32, 8192
_GROUP_COLUMNS = ["lang", "source"]
_TILE_COLUMNS = ["lang", "low_block", "high_block", "term_bucket"]
_PAIRS_SCHEMA = "lang string, source string, item string, value bigint"


def _normalized_group_columns() -> list[Column]:
    return [
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in _GROUP_COLUMNS
    ]


def _count_shard_terms(shard: pa.RecordBatch) -> pa.RecordBatch:
    # Sort documents by group so that the pointers within each run of equal terms are also ordered by group.
    shard = shard.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
    group_codes = (
        pc.dictionary_encode(shard[name]).indices.to_numpy() for name in _GROUP_COLUMNS
    )
    group_ids = lengths_to_row_ids(np.diff(find_run_offsets(*group_codes)))
    terms = find_terms(shard["text"])
    lengths = terms.stops - terms.starts
    length_codes = pc.dictionary_encode(pa.array(lengths)).indices.to_numpy()
    ranks = rank_strings(
        sliding_uint64_view(terms.data, ">u8"), terms.starts, lengths, length_codes
    )
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    pointers = sorted_keys & 0xFFFFFFFF
    doc_indices = lengths_to_row_ids(np.diff(terms.bounds))[pointers]

    run_offsets = find_run_offsets(sorted_keys >> 32, group_ids[doc_indices])
    first_terms = pointers[run_offsets[:-1]]
    first_docs = doc_indices[run_offsets[:-1]]
    term_bytes = to_binary_array(
        gather_ranges(terms.data, terms.starts[first_terms], lengths[first_terms]),
        lengths_to_offsets(lengths[first_terms]),
    )
    return pa.record_batch(
        {
            **{name: shard[name].take(first_docs) for name in _GROUP_COLUMNS},
            "term": term_bytes.view(pa.string()),
            "n": np.diff(run_offsets),
            "n_documents": np.diff(
                np.searchsorted(
                    find_run_offsets(sorted_keys >> 32, doc_indices), run_offsets
                )
            ),
        }
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """Return term frequency ``n`` and document frequency ``n_documents`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            _count_shard_terms, rebatch_by_bytes(batches, "text", _SHARD_BYTES)
        )

    texts = docs.select(*_normalized_group_columns(), valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, n bigint, n_documents bigint",
    )
    return partial_counts.groupBy(*_GROUP_COLUMNS, "term").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_documents"))
    )


def _smoothed_share(count: str, total: str) -> Column:
    """Return a term's smoothed share, scaled by ``WHOLE``. Uses a decimal to avoid 64-bit overflow on large corpora."""
    return expr(
        f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(20)) * {WHOLE} DIV ({total} + {SMOOTHING} * n_terms)"
    )


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _replicate_to_tiles(df: DataFrame, term_bucket: Column) -> DataFrame:
    """Replicate each row once for every source block that its own block is compared with."""
    own_block = pmod(xxhash64("source"), "n_blocks")
    other_block = col("other_block")
    return (
        df.withColumn("term_bucket", term_bucket)
        .withColumn("other_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {
                "low_block": least(own_block, other_block),
                "high_block": greatest(own_block, other_block),
            }
        )
        .withColumn("side", signum(own_block - other_block).cast("int"))
    )


def _compare_tile(sources: pa.Table, shares: pa.Table) -> pa.Table:
    """Compute the partial distance over the tile's terms for each pair of its sources.

    Terms used by none of these sources are absent from the input. To account for them, the first bucket adds the
    distance between the two unseen-term shares for the whole vocabulary (``n_charged``), and every bucket subtracts
    it again for the terms it contains.
    """
    source_names = sources["source"].combine_chunks()
    unseen_shares = sources["unseen"].to_numpy()
    side = sources["side"].to_numpy()
    terms = pc.dictionary_encode(shares["term"].combine_chunks())
    p = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    p[
        pc.index_in(shares["source"], source_names).to_numpy(), terms.indices.to_numpy()
    ] = shares["p"].to_numpy()
    pair_mask = np.triu(side[:, None] == -side, k=1)
    distances = (sources["n_charged"][0].as_py() - p.shape[1]) * _chi_square_distance(
        unseen_shares[:, None], unseen_shares
    )
    for source_idx, row_mask in enumerate(pair_mask):
        distances[source_idx, row_mask] += _chi_square_distance(
            p[source_idx], p[row_mask]
        ).sum(axis=1)
    left, right = np.nonzero(pair_mask | pair_mask.T)
    pair_distances = distances[np.minimum(left, right), np.maximum(left, right)]
    return (
        sources.select(_GROUP_COLUMNS)
        .take(left)
        .append_column("item", source_names.take(right))
        .append_column("value", [pair_distances])
    )


class SourceAudit:
    """Compare term usage across each language's sources, over terms in at least ``min_documents`` of its documents.

    Given a vocabulary of V such terms, a term that occurs n times among a source's N occurrences has the share
    ``p = 1 + WHOLE * (n + 2) // (N + 2 * V)``. The distance between two shares is ``(p - q) ** 2 // (p + q)``;
    its sum over all terms is the triangular discrimination.

    A null text, ``lang`` or ``source`` is treated as empty. Sources without terms are still compared, and all
    distances are 0 for a language with an empty vocabulary. Texts are not truncated and rows are not deduplicated.
    Rank ties are broken by ``item`` in UTF-8 order. No other columns are read, and empty input produces empty
    output.
    """

    def __init__(self, docs: DataFrame, min_documents: int = 10) -> None:
        # Each window partition holds one row per source, regardless of term frequency.
        term_window = Window.partitionBy("lang", "term")
        lang_window = Window.partitionBy("lang")
        term_stats = {
            "lang_n": F.sum("n").over(term_window),
            "is_first": col("source") == F.min("source").over(term_window),
        }
        counts = count_terms(docs).withColumns(
            {**term_stats, "n_documents": F.sum("n_documents").over(term_window)}
        )
        frequent_terms = materialize(
            counts.filter(col("n_documents") >= min_documents).drop("n_documents")
        )
        source_counts = frequent_terms.select(
            *_GROUP_COLUMNS, "n", col("is_first").cast("int").alias("new_terms")
        )
        self._sources = materialize(
            source_counts.union(
                docs.select(*_normalized_group_columns(), lit(0), lit(0))
            )
            .groupBy(*_GROUP_COLUMNS)
            .agg(F.sum("n").alias("total"), F.sum("new_terms").alias("new_terms"))
            .select(
                *_GROUP_COLUMNS,
                "total",
                F.sum("total").over(lang_window).alias("lang_total"),
                F.sum("new_terms").over(lang_window).alias("n_terms"),
                (floor(F.sum("new_terms").over(lang_window) / _TILE_TERMS) + 1).alias(
                    "n_buckets"
                ),
                ceil(F.count("*").over(lang_window) / _TILE_SOURCES).alias("n_blocks"),
            )
        )
        shares = {
            "p": _smoothed_share("n", "total"),
            "q": _smoothed_share("lang_n", "lang_total"),
        }
        self._shares = lookup(
            frequent_terms, self._sources, _GROUP_COLUMNS
        ).withColumns(shares)

    def distances(self) -> DataFrame:
        """Return the distance (``value``) and ``rank`` of every other source (``item``) per ``lang`` and ``source``."""
        sources = _replicate_to_tiles(
            self._sources, explode(sequence(lit(0), col("n_buckets") - 1))
        ).select(
            *_TILE_COLUMNS,
            "source",
            "side",
            when(col("n_terms") > 0, _smoothed_share("0", "total"))
            .otherwise(1)
            .alias("unseen"),
            when(col("term_bucket") == 0, col("n_terms"))
            .otherwise(0)
            .alias("n_charged"),
        )
        shares = _replicate_to_tiles(
            self._shares, pmod(xxhash64("term"), "n_buckets")
        ).select(*_TILE_COLUMNS, "source", "term", "p")
        partial_distances = (
            sources.groupBy(*_TILE_COLUMNS)
            .cogroup(shares.groupBy(*_TILE_COLUMNS))
            .applyInArrow(_compare_tile, _PAIRS_SCHEMA)
        )
        pairs = partial_distances.groupBy(*_GROUP_COLUMNS, "item").agg(
            F.sum("value").alias("value")
        )
        rank_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
        return pairs.withColumn("rank", row_number().over(rank_window))

    def telling_terms(self, limit: int = 10) -> DataFrame:
        """Return each source's ``limit`` most overrepresented terms for its language, in the ``distances`` schema."""
        overrepresented = self._shares.filter("p > q").select(
            *_GROUP_COLUMNS,
            col("term").alias("item"),
            expr("(p - q) * (p - q) DIV (p + q)").alias("value"),
        )
        return get_top_k_per_group(
            overrepresented, [desc("value"), "item"], limit, by=_GROUP_COLUMNS
        )

    def report(self, limit: int = 10) -> DataFrame:
        """Union ``distances`` and ``telling_terms``, with ``part`` set to "pair" and "term" respectively."""
        pairs = self.distances().withColumn("part", lit("pair"))
        terms = self.telling_terms(limit).withColumn("part", lit("term"))
        return pairs.unionByName(terms).select(
            *_GROUP_COLUMNS, "part", "item", "value", "rank"
        )
