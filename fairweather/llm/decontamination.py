"""Benchmark decontamination: find and remove passages of training documents that leak test items.

The items' words are indexed in a generalised suffix automaton. Documents are streamed through it map-side, which
gives the longest match against any item ending at each word. A match leaks its item once it reaches the length or
coverage threshold. Words are compared by their bytes, so hash collisions cannot cause false positives.

A benchmark of any size is split into partitions, whose automata are built in parallel on the executors. A bounded
number of automata are broadcast at a time and share one scan of the documents.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
)

from fairweather.llm.automaton import SuffixAutomaton
from fairweather.llm.documents import (
    nest_document,
    document_key_columns,
    text_or_empty,
    unnest_document,
)
from fairweather.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    ranges,
    find_run_offsets,
    slice_by_bytes,
)
from fairweather.llm.scratch import materialize
from fairweather.llm.suffix_dedup import retained_bytes
from fairweather.llm.terms import TermSpans, find_terms
from fairweather.operators.joins import lookup
from fairweather.session import frees_scratch
from fairweather.sources.datasets import dataset_path

# Bytes of item text per automaton. A Python worker needs about 10x this in memory to hold one, and 60x to build it.
INDEX_PART_BYTES = 8 << 20
PARTS_PER_SCAN = 4
_SLICE_BYTES = 4 << 20
_DOC_KEY_COLUMNS = ["id_key", "text_key"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, removed {_SPANS_TYPE}, items array<string>"
)
_LEAKED_ITEMS_SCHEMA = pa.schema({"text": pa.int64(), "item_id": pa.string()})
_INDEX_SCHEMA = (
    "edges array<bigint>, targets array<int>, links array<int>, longest array<int>, vocabulary array<binary>, "
    "widths array<bigint>, windows array<bigint>, window_items array<bigint>, item_ids array<string>"
)


@dataclass(frozen=True)
class LeakThresholds:
    """A match leaks an item if it has at least ``length`` words or covers at least ``percent`` of the item's words."""

    length: int = 10
    percent: int = 100

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A leak has at least one word, and covers above 0 and up to 100 percent of its item."
            )

    def widths(self, n_words: np.ndarray) -> np.ndarray:
        """Return the minimum number of consecutive words that leaks each item, given its length ``n_words``."""
        return np.minimum(self.length, -(-n_words * self.percent // 100))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/benchmark.parquet``."""
    return spark.read.parquet(dataset_path(folder, "benchmark"))


def _window_keys(states: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Pack state and width into a key. It is unique because a state represents one substring of each length."""
    return states.astype(np.int64) << 32 | widths


def _find_marked_runs(
    is_marked: np.ndarray, words: TermSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of marked words. Runs never cross text boundaries."""
    bounds = find_run_offsets(is_marked, lengths_to_row_ids(np.diff(words.bounds)))
    is_marked_run = is_marked[bounds[:-1]]
    return bounds[:-1][is_marked_run], bounds[1:][is_marked_run]


class _Index(NamedTuple):
    """The search index for one benchmark partition.

    ``windows`` holds the sorted keys of the shortest n-grams that count as leaks, repeated for each containing item.
    """

    automaton: SuffixAutomaton
    vocabulary: pa.Array
    widths: np.ndarray
    windows: np.ndarray
    window_items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, limits: LeakThresholds) -> "_Index":
        words = find_terms(items["text"], string.digits)
        encoded = pc.dictionary_encode(words.spellings())
        symbols = encoded.indices.to_numpy()
        n_words = np.diff(words.bounds)
        automaton = SuffixAutomaton.of(
            symbols[start:stop].tolist() for start, stop in pairwise(words.bounds)
        )
        states, lengths = automaton.matches(
            symbols, words.bounds[:-1], words.bounds[1:], limits.length
        )
        widths = np.repeat(limits.widths(n_words), n_words)
        ends = np.flatnonzero(lengths >= widths)
        windows = _window_keys(
            automaton.shortened(states[ends], widths[ends]), widths[ends]
        )
        order = np.argsort(windows)
        widths_desc = np.unique(widths)[::-1]
        item_ids = items["item_id"].combine_chunks()
        return cls(
            automaton,
            encoded.dictionary,
            widths_desc,
            windows[order],
            lengths_to_row_ids(n_words)[ends[order]],
            item_ids,
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialise the index as a single row of ``_INDEX_SCHEMA``."""
        arrays = {**self.automaton._asdict(), **self._asdict()}
        del arrays["automaton"]
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )

    @classmethod
    def from_row(cls, table: pa.Table, row_index: int) -> "_Index":
        """Deserialise a row written by ``as_row``, without copying its data."""
        arrays = {name: table[name][row_index].values for name in table.column_names}
        arrays |= {
            name: array.to_numpy()
            for name, array in arrays.items()
            if pa.types.is_integer(array.type)
        }
        return cls(SuffixAutomaton(*map(arrays.pop, SuffixAutomaton._fields)), **arrays)

    def occurrences(self, words: TermSpans, tokens: pa.Array) -> np.ndarray:
        """Find the indexed windows in the texts. Returns three rows: start word, exclusive stop word and window key."""
        matches = [np.zeros((3, 0), np.int64)]
        symbols = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word ends every match, and a run shorter than the smallest window cannot contain one.
        starts, stops = _find_marked_runs(symbols >= 0, words)
        is_long_enough = stops - starts >= min(self.widths, default=1)
        states, lengths = self.automaton.matches(
            symbols,
            starts[is_long_enough],
            stops[is_long_enough],
            max(self.widths, default=1),
        )
        for width in self.widths:
            ends = np.flatnonzero(lengths >= width)
            states[ends] = self.automaton.shortened(states[ends], width)
            keys = _window_keys(states[ends], width)
            is_window = (
                self.windows.take(np.searchsorted(self.windows, keys), mode="clip")
                == keys
            )
            matches.append(np.stack([ends + 1 - width, ends + 1, keys])[:, is_window])
        return np.concatenate(matches, axis=1)

    def items(self, text_ids: np.ndarray, keys: np.ndarray, n_texts: int) -> pa.Table:
        """Return a (``text``, ``item_id``) row for each item that contains any window matched in that text."""
        items_per_text = [self.window_items[:0]] * n_texts
        order = np.argsort(text_ids)
        for start, stop in pairwise(find_run_offsets(text_ids[order])):
            unique_keys = np.unique(keys[order[start:stop]])
            low, high = (
                np.searchsorted(self.windows, unique_keys, side)
                for side in ("left", "right")
            )
            items_per_text[text_ids[order[start]]] = np.unique(
                self.window_items[ranges(low, high - low)]
            )
        item_ids = self.item_ids.take(np.concatenate(items_per_text))
        return pa.table(
            {
                "text": lengths_to_row_ids(np.fromiter(map(len, items_per_text), int)),
                "item_id": item_ids,
            },
            _LEAKED_ITEMS_SCHEMA,
        )


def _search_indexes(
    indexes: Sequence[_Index], texts: pa.Array, prior_spans: pa.Array
) -> pa.Array:
    """Return a ``_MATCHES_SCHEMA`` struct per text, merging in the ``prior_spans`` found by earlier scans."""
    words = find_terms(texts, string.digits)
    spans, offsets = (
        prior_spans.flatten(),
        words.offsets[lengths_to_row_ids(pc.list_value_length(prior_spans).to_numpy())],
    )
    hit_ranges = [
        np.searchsorted(
            words.starts,
            [offsets + spans.field(field).to_numpy() for field in ("start", "stop")],
        )
    ]
    tokens = words.spellings()
    leaked_tables = [_LEAKED_ITEMS_SCHEMA.empty_table()]
    for index in indexes:
        starts, stops, keys = index.occurrences(words, tokens)
        hit_ranges.append(np.stack([starts, stops]))
        leaked_tables.append(
            index.items(np.searchsorted(words.bounds, stops) - 1, keys, len(texts))
        )
    text_ids, item_ids = pa.concat_tables(leaked_tables).sort_by("text").columns
    items = pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)), item_ids.combine_chunks()
    )

    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(words.starts) + 1)
        for endpoints in np.hstack(hit_ranges)
    )
    starts, stops = _find_marked_runs(
        np.cumsum(start_counts - stop_counts)[:-1] > 0, words
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    byte_ranges = (
        np.stack([words.starts[starts], words.stops[stops - 1]])
        - words.offsets[lengths_to_row_ids(np.diff(span_offsets))]
    )
    spans = pa.StructArray.from_arrays(
        list(byte_ranges.astype(np.int32)), ["start", "stop"]
    )
    n_hit = np.diff(lengths_to_offsets(stops - starts)[span_offsets])
    columns = [
        np.diff(words.bounds),
        n_hit,
        pa.ListArray.from_arrays(span_offsets, spans),
        items,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "removed", "items"])


def _build_scan_indexes(
    benchmark: DataFrame, limits: LeakThresholds, part_bytes: int
) -> list[DataFrame]:
    """Index the benchmark in partitions of about ``part_bytes``, and return one DataFrame of indexes per scan.

    There is always at least one scan, even for an empty benchmark.
    """
    columns = (
        col("item_id").cast("string").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    items = materialize(benchmark.select(*columns).distinct())
    total_bytes = items.agg(
        F.sum(F.length("text") + coalesce(octet_length("item_id"), lit(0)))
    ).first()[0]
    n_partitions = math.ceil((total_bytes or 1) / part_bytes)

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            partition = pa.Table.from_batches(batches)
            yield _Index.of(partition, limits).as_row().append_column(
                "scan", [partition["part"][0].as_py() // PARTS_PER_SCAN]
            )

    partitioned_df = items.withColumn(
        "part", pmod(F.hash("item_id", "text"), lit(n_partitions))
    ).repartitionById(n_partitions, "part")
    indexes_df = materialize(
        partitioned_df.mapInArrow(build_index, f"{_INDEX_SCHEMA}, scan bigint")
    )
    return [
        indexes_df.filter(col("scan") == scan).drop("scan")
        for scan in range(math.ceil(n_partitions / PARTS_PER_SCAN))
    ]


def _broadcast_indexes(indexes: DataFrame) -> Broadcast:
    """Broadcast the indexes as an Arrow table, which executors can unpickle without this package installed."""
    return indexes.sparkSession.sparkContext.broadcast(indexes.toArrow())


def _matches_column(shared: Broadcast, prior_spans: Column) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        indexes = [
            _Index.from_row(shared.value, row_index)
            for row_index in range(len(shared.value))
        ]
        for texts, spans in batches:
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                yield _search_indexes(indexes, texts[row_slice], spans[row_slice])

    # The explode stops Spark from re-evaluating the UDF for a downstream filter on its result.
    return explode(F.array(search(text_or_empty().cast("binary"), prior_spans))).alias(
        "found"
    )


@frees_scratch
def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    part_bytes: int = INDEX_PART_BYTES,
) -> DataFrame:
    """Annotate each document with its leaks of ``benchmark``, a table of ``item_id`` and ``text``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``n_words`` is the
    document's word count and ``n_hit`` the number of words inside a leak. ``removed`` holds the maximal runs of those
    words as half-open UTF-8 byte spans (``start``, ``stop``), and ``items`` the sorted ids of the leaked items as
    strings. Texts are searched in full regardless of length, and matches never cross document or item boundaries.
    A match shared by several items leaks all of them.

    Null and empty texts have no words, in either input. Every row of ``docs`` is checked, even if its id is null or
    duplicated. Items that share an id are listed once; an item with a null id still matches but is not listed. Other
    columns pass through, unless they share a name with an added column. Empty ``docs`` returns no rows, and an empty
    benchmark produces no leaks.
    """
    empty_spans = F.array().cast(_SPANS_TYPE)
    empty_items = F.array().cast("array<string>")
    keyed_docs = docs.select(nest_document(), "text", *document_key_columns())

    def find_leaks(indexes: DataFrame) -> DataFrame:
        index_broadcast = _broadcast_indexes(indexes)
        matched_df = keyed_docs.select(
            *_DOC_KEY_COLUMNS, _matches_column(index_broadcast, empty_spans)
        ).filter("found.n_hit > 0")
        leaks_df = materialize(
            matched_df.select(
                *_DOC_KEY_COLUMNS, "found.removed", "found.items"
            ).distinct()
        )
        index_broadcast.unpersist()
        return leaks_df

    *prior_scans, last_scan = _build_scan_indexes(benchmark, limits, part_bytes)
    prior_spans = empty_spans
    prior_items = empty_items
    if prior_scans:
        agg_exprs = (
            flatten(collect_list(name)).alias(name) for name in ("removed", "items")
        )
        keyed_docs = lookup(
            keyed_docs,
            reduce(DataFrame.union, map(find_leaks, prior_scans))
            .groupBy(*_DOC_KEY_COLUMNS)
            .agg(*agg_exprs),
            _DOC_KEY_COLUMNS,
            "left",
        )
        prior_spans = coalesce("removed", empty_spans)
        prior_items = coalesce("items", empty_items)
    return unnest_document(
        keyed_docs.select(
            "document",
            prior_items.alias("earlier_items"),
            _matches_column(_broadcast_indexes(last_scan), prior_spans),
        ),
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        removed=col("found.removed"),
        items=sort_array(array_compact(array_union("found.items", "earlier_items"))),
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_leak_fraction: float = 0.5,
) -> DataFrame:
    """Remove the spans found by ``mark_leaks`` from each document, and recompute ``n_chars`` where the text changed.

    A document is dropped if leaks cover more than ``max_leak_fraction`` of its words. Documents without leaks are
    unchanged, including those with null text. Leaks are detected on the input only, so words that become adjacent
    after a removal are not rechecked.
    """
    marked_df = mark_leaks(
        docs.select("doc_id", "text", nest_document()), benchmark, limits
    )
    is_clean = col("n_hit") == 0
    cleaned_text = when(is_clean, col("text")).otherwise(
        retained_bytes().cast("string")
    )
    updated_columns = {"text": cleaned_text}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_clean, col("document.n_chars")).otherwise(
            F.length(cleaned_text)
        )
    return unnest_document(
        marked_df.filter(col("n_hit") <= max_leak_fraction * col("n_words")),
        **updated_columns,
    )
