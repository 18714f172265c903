"""Group spelling variants in a corpus under much more frequent words at edit distance 1.

Neighbours are found with frequency-vector tries (see ``count_trie``). A single edit leaves either the prefix or the
suffix of a word unchanged, so there is one trie per prefix and per suffix, and each word is inserted into two. For
tries too large for one task, Spark traverses the upper levels under the same edit budget and tasks search the subtries.
The vocabulary is never broadcast or collected.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from fairweather.llm.count_trie import (
    COUNT_OFFSETS,
    GROUPS,
    MOST_LETTERS,
    CountTrie,
    common_run_lengths,
    count_letter_groups,
)
from fairweather.llm.documents import valid_utf8_text, lower_ascii
from fairweather.llm.ragged import lengths_to_offsets
from fairweather.llm.scratch import materialize
from fairweather.operators.joins import lookup
from fairweather.session import frees_scratch, get_shuffle_partitions

LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"
# Maximum number of words in a subtrie searched by one task, and the minimum size worth splitting further.
NODE_WORDS, _FEW_WORDS = 50_000, 2_000
_ANCHOR_LETTERS = 3
_LEVELS_PER_PASS = 4
_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` (a maximal run of ``LETTER_PATTERN``, with A-Z lowercased) and its corpus count ``n``."""
    matches = regexp_extract_all(
        valid_utf8_text(), lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select(explode(matches).alias("run")).select(
        lower_ascii(col("run")).alias("word")
    )
    return (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def _descend_one_level(searches: DataFrame, level: int) -> DataFrame:
    """Advance each search to the child matching its letter count, and to the alternative its edit budget allows."""
    group_letters = F.filter(
        split("word", ""), lambda letter: F.ascii(letter) % GROUPS == level
    )
    letter_count = col("own")
    budget_used = col("spent")
    exact_child = struct(letter_count.alias("child"), budget_used.alias("spent"))
    offset_child = struct(
        (letter_count + get(lit(list(COUNT_OFFSETS)), budget_used)).alias("child"),
        (budget_used + 1).alias("spent"),
    )
    return (
        searches.withColumn("own", least(size(group_letters), lit(MOST_LETTERS)))
        .select("word", "n", "node", inline(array(exact_child, offset_child)))
        .filter(col("child").between(0, MOST_LETTERS))
        .select(
            "word",
            "n",
            concat("node", col("child").cast("string")).alias("node"),
            "spent",
        )
    )


def _replicate_to_tiles(searches: DataFrame) -> DataFrame:
    """Hash-partition a leaf's words into ``n_parts`` and pair every query partition with every indexed partition."""
    own_part = pmod(xxhash64("word"), "n_parts")
    other_part = col("other_part")
    index_flags = when(col("spent") == 0, lit([False, True])).otherwise(lit([False]))
    tile = when(col("resides"), concat_ws(" ", other_part, own_part)).otherwise(
        concat_ws(" ", own_part, other_part)
    )
    return (
        searches.withColumn("other_part", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("resides", explode(index_flags))
        .withColumns(
            {"node": concat_ws(" ", "node", tile), "searches": ~col("resides")}
        )
        .drop("other_part")
    )


def _assign_subtries(counts: DataFrame, anchor: int, node_words: int) -> DataFrame:
    """Assign each word to every ``node`` it reaches, at the first ``depth`` where at most ``node_words`` reach it."""
    root_keys = array(
        *(
            concat(lit(marker), affix_fn("word", lit(anchor)))
            for marker, affix_fn in zip("<>", (F.left, F.right))
        )
    )
    searches = counts.select(
        "word", "n", explode(root_keys).alias("node"), lit(0).alias("spent")
    )
    assigned = []
    for depth in range(0, GROUPS + 1, _LEVELS_PER_PASS):
        node_sizes = searches.groupBy("node").agg(
            ceil(count("*") / node_words).alias("n_parts")
        )
        oversized_nodes = materialize(node_sizes.filter("n_parts > 1"))
        search_columns = {
            "depth": lit(depth),
            "resides": col("spent") == 0,
            "searches": lit(True),
        }
        annotated = lookup(searches, oversized_nodes, ["node"], "left").withColumns(
            search_columns
        )
        assigned.append(annotated.filter("n_parts IS NULL"))
        if oversized_nodes.isEmpty():
            break
        searches = annotated.filter("n_parts IS NOT NULL")
        if depth == GROUPS:
            assigned.append(_replicate_to_tiles(searches))
        else:
            searches = materialize(
                reduce(
                    _descend_one_level, range(depth, depth + _LEVELS_PER_PASS), searches
                )
            )
    return reduce(DataFrame.unionByName, assigned).drop("n_parts")


def _search_cell(cell: pa.Table, anchor: int) -> pa.Table:
    """Find the word pairs at edit distance 1 in the subtries of one cell."""
    depth, budget_used, is_indexed, is_query = (
        cell[name].to_numpy() for name in ("depth", "spent", "resides", "searches")
    )
    code_points = np.frombuffer(
        "".join(cell["word"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(cell["word"]).to_numpy()
    ranks = pc.rank(cell["word"], tiebreaker="dense").to_numpy()
    offsets = lengths_to_offsets(lengths)
    in_suffix_trie = pc.starts_with(cell["node"], ">").to_numpy()
    # Levels above a node have already been traversed, so zero their counts to give each a single child.
    counts = count_letter_groups(code_points, lengths) * (
        np.arange(GROUPS)[:, None] >= depth
    )
    roots = pc.dictionary_encode(cell["node"].combine_chunks()).indices.to_numpy()
    trie = CountTrie(roots, counts, np.flatnonzero(is_indexed))
    pairs = [np.zeros((2, 0), np.int64)]
    for left, right, same_leaf in trie.candidates(
        np.flatnonzero(is_query), budget_used[is_query]
    ):
        is_candidate = (np.abs(lengths[left] - lengths[right]) <= 1) & (
            ~same_leaf | (ranks[left] < ranks[right])
        )
        left = left[is_candidate]
        right = right[is_candidate]
        min_len = np.minimum(lengths[left], lengths[right])
        max_len = np.maximum(lengths[left], lengths[right])
        prefix_len = common_run_lengths(
            code_points, offsets[left], offsets[right], min_len, step=1
        )
        suffix_len = common_run_lengths(
            code_points,
            offsets[left + 1] - 1,
            offsets[right + 1] - 1,
            min_len - prefix_len,
            step=-1,
        )
        # To avoid duplicates, pairs that share both anchors are emitted only by the prefix trie.
        is_match = (prefix_len + suffix_len == max_len - 1) & ~(
            in_suffix_trie[left] & (prefix_len >= anchor)
        )
        pairs.append(np.stack([left[is_match], right[is_match]]))
    columns = [
        cell[name].take(indices)
        for indices in np.concatenate(pairs, axis=1)
        for name in ("word", "n")
    ]
    return pa.table(columns, ["word", "n", "other", "other_n"])


def find_near_pairs(counts: DataFrame, node_words: int = NODE_WORDS) -> DataFrame:
    """Return each pair of ``word`` and ``other`` at edit distance 1 once, with their counts ``n`` and ``other_n``.

    ``counts`` is the materialized output of ``count_words``. An edit inserts, deletes or substitutes one code point.
    ``node_words`` limits memory per task and does not affect the result.
    """
    n_words, min_word_length = counts.agg(count("*"), F.min(length("word"))).first()
    anchor = min(_ANCHOR_LETTERS, (min_word_length or 0) // 2)
    n_partitions = get_shuffle_partitions(counts.sparkSession)
    rows_per_partition = 2 * n_words // n_partitions
    assigned = _assign_subtries(
        counts, anchor, min(node_words, max(rows_per_partition, _FEW_WORDS))
    )
    n_cells = max(n_partitions, math.ceil(assigned.count() / node_words))
    cells = assigned.withColumn(
        "cell", pmod(xxhash64("node"), lit(n_cells))
    ).repartition(n_cells, "cell")
    return cells.groupBy("cell").applyInArrow(
        lambda cell: _search_cell(cell, anchor), _PAIRS_SCHEMA
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's ``form`` chain to its ``root`` by pointer jumping, doubling the distance each iteration."""
    ancestors = forms.select("word", col("form").alias("root")).dropna()
    while True:
        joined = materialize(
            lookup(ancestors, ancestors.toDF("root", "further"), ["root"], "left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return ancestors
        ancestors = joined.select("word", coalesce("further", "root").alias("root"))


@frees_scratch
def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return each word from ``count_words`` with its count ``n``, neighbour count ``n_near`` and preferred spelling.

    The preferred spelling, ``form``, is the most frequent word at edit distance 1 if its count ``form_n`` is at least
    ``ratio`` times ``n``, and null otherwise. Ties are broken by code point order. ``root`` is the end of the chain of
    forms and identifies the group; a word without a form is its own root.

    Only ``text`` is read, and it is never truncated. Null and empty texts contribute no words, duplicate rows are
    counted every time they occur, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could run in a circle."
        )
    counts = materialize(count_words(docs, min_length, min_count))
    symmetric_edges = (
        struct(
            col(word_col).alias("word"),
            col(form_col).alias("form"),
            col(count_col).alias("form_n"),
        )
        for word_col, form_col, count_col in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    most_frequent = F.min(struct((-col("form_n")).alias("rarity"), "form"))
    neighbours = (
        find_near_pairs(counts).select(inline(array(*symmetric_edges))).groupBy("word")
    )
    summary = neighbours.agg(
        count("*").alias("n_near"),
        most_frequent.form.alias("form"),
        (-most_frequent.rarity).alias("form_n"),
    )
    meets_ratio = col("form_n") >= ratio * col("n")
    forms = materialize(
        counts.join(summary.hint("merge"), "word", "left")
        .withColumns(
            {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
        )
        .fillna({"n_near": 0})
    )
    with_roots = lookup(forms, _roots(forms), ["word"], "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
