"""Exact self-join of documents on the Jaccard similarity of their word shingles (PPJoin+, Xiao et al., 2008).

Two sufficiently similar sets must share one of their rarest shingles, so only those prefixes are joined.
The length, positional and suffix filters prune candidates that cannot reach the required overlap, and each
remaining pair is verified once. Documents with identical shingle sets are treated as one set throughout.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fairweather.llm.components import connected_components
from fairweather.llm.documents import (
    nest_document,
    document_key_columns,
    unnest_document,
    deduplicate_by_key,
)
from fairweather.llm.scratch import materialize
from fairweather.llm.shingle_sets import build_shingle_sets
from fairweather.operators.joins import lookup, salted_join
from fairweather.session import frees_scratch, get_shuffle_partitions

# Recursion depth of the suffix filter. Each level halves a pair's suffixes.
_SUFFIX_FILTER_DEPTH = 2
# Shingles per tile side, and the minimum size charged per set. The minimum also bounds the pairs per tile.
_TILE_SHINGLES, _LEAST_SHINGLES = 1 << 20, 1 << 11
_CELLS_PER_TASK = 32


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def overlap_upper_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Bound the overlap of two sorted sets by recursively splitting both at the median of ``left`` (suffix filter)."""
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(left) // 2
    split = int(right.searchsorted(left[mid]))
    pivot_match = int(split < len(right) and right[split] == left[mid])
    overlap_below = overlap_upper_bound(left[:mid], right[:split], depth - 1)
    return (
        overlap_below
        + pivot_match
        + overlap_upper_bound(left[mid + 1 :], right[split + pivot_match :], depth - 1)
    )


def _verify_candidates(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    set_indices = [
        pc.index_in(pairs[side], sets["node"].combine_chunks()).to_numpy()
        for side in ("left", "right")
    ]
    size_sums = sum(sets["size"].to_numpy()[idx] for idx in set_indices)
    shared_tokens = sets["shared"].to_numpy()
    min_overlap = -(-percent * size_sums // (100 + percent))
    overlap = np.full(len(pairs), -1)
    for i, (token, *token_sets) in enumerate(
        zip(
            pairs["token"].to_numpy(),
            *(shared_tokens[idx] for idx in set_indices),
            strict=True,
        )
    ):
        suffixes = (
            tokens[tokens.searchsorted(token, "right") :] for tokens in token_sets
        )
        if 1 + overlap_upper_bound(*suffixes) >= min_overlap[i]:
            overlap[i] = len(np.intersect1d(*token_sets, assume_unique=True))
    metrics = {
        "overlap": overlap,
        "union": size_sums - overlap,
        "linked": overlap >= min_overlap,
    }
    return pa.table({"left": pairs["left"], "right": pairs["right"]} | metrics).filter(
        overlap >= 0
    )


def _explode_endpoints() -> Column:
    return explode(array("left", "right")).alias("node")


def _in_cells(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Assign each pair a ``cell``, the partition key for verification. Return the pairs and the number of cells.

    The sets matched on one token are split into blocks of bounded size, and the pairs between two blocks form a
    tile. A tile never spans cells, so in a densely paired group each set is shuffled once per tile, not once per pair.
    """
    token_members = (
        pairs.select("token", "size", _explode_endpoints())
        .groupBy("token", "node")
        .agg(F.max("size").alias("size"))
    )
    load = F.sum(greatest("size", lit(_LEAST_SHINGLES))) / _TILE_SHINGLES
    token_loads = materialize(token_members.groupBy("token").agg(load.alias("load")))
    n_cells = max(
        get_shuffle_partitions(pairs.sparkSession),
        math.ceil(token_loads.agg(F.sum("load")).first()[0] or 0),
    )
    pairs_with_load = lookup(pairs, token_loads.filter("load > 1"), ["token"], "left")
    tile = xxhash64(
        "token", *(pmod(xxhash64(side), ceil("load")) for side in ("left", "right"))
    )
    # Each tile of a large group gets its own cell, while small groups are hashed into shared cells.
    cell = when(col("load").isNull(), pmod(tile, lit(n_cells))).otherwise(tile)
    return pairs_with_load.select("left", "right", "token", cell.alias("cell")), n_cells


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A document's set holds its distinct ``width``-word shingles, with A-Z lowercased. A shorter text yields a single
    shingle of all its words. A null, empty or blank text has no shingles and is never linked. Texts are not
    truncated, and the threshold is inclusive. Shingles are compared by a 48-bit hash within buckets of about
    a million.

    Each row is a document, so duplicate rows count as copies of each other. Null ids are included, but become a
    group's id only if it has no non-null id. Only ``doc_id`` and ``text`` are read. Empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, percent: int = 80, width: int = 5) -> None:
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "The threshold must lie between 1 and 100 percent, and a shingle needs a word."
            )
        self._docs, self._percent = docs, percent
        rows = materialize(build_shingle_sets(docs, width, percent))
        self._rows = rows.drop("shared")
        # Excludes sets that share too few shingles with the rest of the corpus to reach the threshold.
        self._sets = materialize(
            rows.filter(F.size("shared") > 0)
            .groupBy("digest")
            .agg(
                F.min("row").alias("node"),
                F.min(struct("id_key", "text_key", "doc_id")).alias("first"),
                first("n_shingles").alias("size"),
                first("shared").alias("shared"),
                count("*").alias("copies"),
            )
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: the tokens among its first ``size - ceil(threshold * size) + 1`` shingles."""
        n_shared = F.size("shared")
        min_overlap = _floor_div(self._percent * col("size") + 99, 100)
        prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
        return self._sets.select(
            "node",
            "size",
            n_shared.cast("bigint").alias("n_shared"),
            prefix.alias("prefix"),
        )

    def _postings(self, prefixes: DataFrame) -> DataFrame:
        """Build the inverted index, with one row per set and prefix ``token``.

        ``reach`` is the largest partner size for which the shingles from that token onward can still
        meet the required overlap.
        """
        n_remaining = col("n_shared") - col("place")
        return (
            prefixes.select("*", posexplode("prefix").alias("place", "token"))
            .withColumn(
                "reach",
                _floor_div(n_remaining * (100 + self._percent), self._percent)
                - col("size"),
            )
            .drop("prefix", "n_shared", "place")
        )

    def _may_match(self, min_size: Column, max_size: Column) -> Column:
        """Build the length and positional filters between a posting and sets whose reach is at most ``other_reach``.

        The predicate is false only if no such set with a size from ``min_size`` to ``max_size`` can pass them.
        """
        size = col("size")
        length_filter = (100 * max_size >= self._percent * size) & (
            100 * size >= self._percent * min_size
        )
        return length_filter & (min_size <= col("reach")) & (size <= col("other_reach"))

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the filters, with their rarest matched ``token`` and larger ``size``."""
        other_size = col("other_size")
        return (
            matches.filter(
                (col("node") != col("other")) & self._may_match(other_size, other_size)
            )
            .groupBy(
                least("node", "other").alias("left"),
                greatest("node", "other").alias("right"),
            )
            .agg(
                F.min("token").alias("token"),
                F.max(greatest("size", other_size)).alias("size"),
            )
        )

    def _hub_candidates(self) -> DataFrame:
        """Pair each set with the hub of each prefix token: the set where that token comes earliest for its size."""
        postings = self._postings(self._prefixes())
        hub = F.max(struct(col("reach") / col("size"), "node", "size", "reach"))
        hubs = (
            postings.groupBy("token")
            .agg(hub.alias("hub"), count("*").alias("sets"))
            .filter("sets > 1")
        )
        hub_postings = hubs.select("token", "hub.node", "hub.size", "hub.reach")
        return self._candidates(
            lookup(
                postings,
                hub_postings.toDF("token", "other", "other_size", "other_reach"),
                ["token"],
            )
        )

    def _candidates_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets differ in ``component``.

        A posting is first joined to one summary row per other component on its token, and to that component's
        sets only if the summary passes the filters. Pairs within a component are never generated.
        """
        postings = self._postings(prefixes)
        token_flags = postings.groupBy("token").agg(
            (F.min("component") < F.max("component")).alias("contested")
        )
        postings = materialize(
            lookup(postings, token_flags.filter("contested").select("token"), ["token"])
        )
        other_postings = postings.select(
            "token", "component", "node", "size", "reach"
        ).toDF("token", "rival", "other", "other_size", "other_reach")
        summaries = other_postings.groupBy("token", "rival").agg(
            F.min("other_size").alias("smallest"),
            F.max("other_size").alias("largest"),
            F.max("other_reach").alias("other_reach"),
        )
        probes = (
            lookup(postings, summaries, ["token"])
            .filter(
                (col("rival") < col("component"))
                & self._may_match(col("smallest"), col("largest"))
            )
            .drop("smallest", "largest", "other_reach")
        )
        # Each probe fans out to a whole component, so even a few dozen probes per key are worth salting.
        return self._candidates(
            salted_join(probes, other_postings, ["token", "rival"], rows_per_salt=64)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the suffix filter, with their ``overlap``, ``union`` and ``linked`` flag."""
        (pairs, n_cells), percent = _in_cells(materialize(candidates)), self._percent
        cell_nodes = pairs.select("cell", _explode_endpoints()).distinct()
        sets = salted_join(
            cell_nodes, self._sets.select("node", "size", "shared"), ["node"]
        )
        n_partitions = max(
            get_shuffle_partitions(pairs.sparkSession), n_cells // _CELLS_PER_TASK
        )
        # Both sides of the cogroup share a lineage, so rename the key to avoid an ambiguous column reference.
        sets = (
            sets.withColumnRenamed("cell", "its_cell")
            .repartition(n_partitions, "its_cell")
            .groupBy("its_cell")
        )
        cogrouped = (
            pairs.repartition(n_partitions, "cell").groupBy("cell").cogroup(sets)
        )
        schema = (
            "left bigint, right bigint, overlap bigint, union bigint, linked boolean"
        )
        return materialize(
            cogrouped.applyInArrow(
                lambda cell_pairs, cell_sets: _verify_candidates(
                    cell_pairs, cell_sets, percent
                ),
                schema,
            )
        )

    def _links(self) -> DataFrame:
        candidates = self._candidates_across(
            self._prefixes().withColumn("component", col("node"))
        )
        return self._verified(candidates).filter("linked")

    def _labelled_rows(self) -> DataFrame:
        """Label each row with the ``first`` document of its component, or null if its set was pruned as unlinkable.

        Near-duplicates are first linked to their hubs, which takes one comparison each. The full join then only
        compares sets across the resulting groups, so the cost of a large group is linear rather than quadratic.
        """

        def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
            joined = lookup(df, components.toDF(column, "lowest"), [column], "left")
            return joined.withColumn(column, coalesce("lowest", column)).drop("lowest")

        hub_pairs = self._verified(self._hub_candidates())
        hub_components = connected_components(
            hub_pairs.filter("linked").select("left", "right")
        )
        prefixes = materialize(
            relabel(
                self._prefixes().withColumn("component", col("node")),
                "component",
                hub_components,
            )
        )
        unverified_pairs = self._candidates_across(prefixes).join(
            hub_pairs, ["left", "right"], "left_anti"
        )
        cross_edges = (
            self._verified(unverified_pairs).filter("linked").select("left", "right")
        )
        components = connected_components(cross_edges.union(hub_components))

        sets = self._sets.select("digest", "first", col("node").alias("component"))
        sets = materialize(relabel(sets, "component", components))
        representatives = sets.groupBy("component").agg(F.min("first").alias("first"))
        labelled_sets = materialize(
            lookup(sets.drop("first"), representatives, ["component"]).drop("component")
        )
        return lookup(self._rows, labelled_sets, ["digest"], "left")

    @frees_scratch
    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        component_id = coalesce("first.doc_id", "doc_id")
        return self._labelled_rows().select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    @frees_scratch
    def deduplicated(self) -> DataFrame:
        """Keep one row per connected component, the one with the smallest id, with all its columns."""
        is_representative = (col("first.id_key") == col("id_key")) & (
            col("first.text_key") == col("text_key")
        )
        key_columns = ["id_key", "text_key"]
        keys_to_drop = materialize(
            self._labelled_rows()
            .filter(~is_representative)
            .select(*key_columns)
            .distinct()
        )
        duplicate_keys = materialize(
            self._rows.groupBy(*key_columns)
            .count()
            .filter("count > 1")
            .select(*key_columns)
        )
        representatives = lookup(
            self._docs.select(nest_document(), *document_key_columns()),
            keys_to_drop,
            key_columns,
            "left_anti",
        )
        return unnest_document(
            deduplicate_by_key(representatives, duplicate_keys, key_columns)
        )

    @frees_scratch
    def memberships(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest id among documents with the same shingle set."""
        rows = lookup(
            self._rows, self._sets.select("digest", "first"), ["digest"], "left"
        )
        return rows.select("doc_id", coalesce("first.doc_id", "doc_id").alias("set_id"))

    @frees_scratch
    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct sets: their ``set_id`` as ``low_id`` and ``high_id``, and ``jaccard``.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate group.
        """
        links = self._links()
        for side in ("left", "right"):
            links = lookup(
                links,
                self._sets.select("node", "first.doc_id").toDF(side, f"{side}_id"),
                [side],
            )
        sorted_ids = array_sort(array("left_id", "right_id"))
        jaccard = col("overlap") / col("union")
        return links.select(
            sorted_ids[0].alias("low_id"),
            sorted_ids[1].alias("high_id"),
            jaccard.alias("jaccard"),
        )

    @frees_scratch
    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates."""
        links = self._links().select("left", "right")
        neighbors = links.union(links.select("right", "left")).toDF("node", "partner")
        copies = self._sets.select("node", "copies")
        neighbor_copies = lookup(
            neighbors, copies.toDF("partner", "copies"), ["partner"]
        ).select("node", "copies")
        counts_by_node = (
            neighbor_copies.union(copies)
            .groupBy("node")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        counts_by_digest = (
            self._sets.select("node", "digest")
            .join(counts_by_node, "node")
            .drop("node")
        )
        rows = lookup(self._rows, counts_by_digest, ["digest"], "left")
        return rows.select("doc_id", coalesce("n_links", lit(0)).alias("n_links"))
