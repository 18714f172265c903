"""Remove passages that occur earlier in the corpus, using a distributed sample sort of all suffixes.

Sampled splitters range-partition the suffixes (ordered as in ``suffix_runs``) into equal-sized buckets. One task sorts
each bucket with multikey quicksort, and a suffix is a duplicate if its window matches its predecessor's. A splitter
is a full suffix key including its position, so even copies of a single passage can span multiple buckets, avoiding
skew. It is also the last suffix of its bucket, which the next bucket uses to compare across the boundary.

Only the splitters for the first hop (see ``buckets.plan_shuffle_strides``) are broadcast. The rest stay in a DataFrame
and are shuffled to the groups that need them, so the bucket count can grow without limit while bucket size stays bounded.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairweather.llm.buckets import group_by_bucket, plan_shuffle_strides
from fairweather.llm.documents import (
    WORD_PATTERN,
    nest_document,
    document_key_columns,
    evaluate_once,
    text_or_empty,
    unnest_document,
)
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_column,
    find_run_offsets,
)
from fairweather.llm.scratch import ensure_deterministic, materialize
from fairweather.llm.suffix_runs import RUN_DTYPE, SPAN_DTYPE, Runs, SuffixOrder
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import with_rank
from fairweather.session import frees_scratch, get_shuffle_partitions

SUFFIXES_PER_BUCKET = 4_000_000
_SAMPLES_PER_BUCKET = 32
_DOC_KEY_COLUMNS = ["id_key", "text_key"]
_MESSAGE_SCHEMA = "bucket bigint, runs binary, text binary, settled binary"
_SPANS_SCHEMA = ", ".join(f"{name} bigint" for name in SPAN_DTYPE.names)


def _count_suffixes(order: SuffixOrder) -> Column:
    return F.length("text") - order.length + 1


def _sample_splitters(
    texts: DataFrame, order: SuffixOrder, total_suffixes: int, buckets: int
) -> DataFrame:
    """Return the exclusive lower-bound key of each ``bucket`` except the first, from a sample sorted by Spark."""
    n_suffixes = _count_suffixes(order)
    interval = math.ceil(max(total_suffixes, 1) / (buckets * _SAMPLES_PER_BUCKET))
    offset = pmod(xxhash64(*_DOC_KEY_COLUMNS), lit(interval))
    windows = (
        texts.filter(offset < n_suffixes)
        .withColumn(
            "start",
            explode(
                sequence(
                    offset,
                    (n_suffixes - 1).cast("bigint"),
                    lit(interval).cast("bigint"),
                )
            ),
        )
        .withColumn(
            "text", substr("text", (col("start") + 1).cast("int"), lit(order.length))
        )
    )

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in order.cut(batch):
                runs.records["start"] = batch["start"].to_numpy()[
                    runs.at // order.length
                ]
                yield pa.record_batch(
                    {
                        "key": to_binary_array(
                            order.keys(runs), np.arange(len(runs.at) + 1)
                        )
                    }
                )

    sample = with_rank(
        windows.mapInArrow(compute_sort_keys, "key binary").distinct(), ["key"]
    )
    bucket = (col("rank") / _SAMPLES_PER_BUCKET).cast("bigint")
    splitters = sample.filter(
        (col("rank") % _SAMPLES_PER_BUCKET == 0) & (bucket < buckets)
    )
    return materialize(
        splitters.select(bucket.alias("bucket"), col("key").alias("splitter"))
    )


def _to_sorted_splitters(rows: pa.Table, order: SuffixOrder) -> np.ndarray:
    return np.sort(
        flatten_column(rows["splitter"].drop_null(), f"S{order.key.itemsize}")[0]
    )


def _pack_messages(
    runs: Runs,
    resolved_spans: np.ndarray,
    order: SuffixOrder,
    splitters: np.ndarray,
    targets: range,
) -> pa.RecordBatch:
    """Partition ``runs`` by ``splitters`` and serialize one message per non-empty bucket in ``targets``."""
    runs, target_indices = order.route(
        runs, splitters, splitters.view(order.key)["token"].copy()
    )
    data, run_starts = order.bytes_of(runs)
    offsets = find_run_offsets(target_indices)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Resolved spans only need to pass through the shuffle, so distribute them evenly across the messages.
    span_offsets = np.linspace(0, len(resolved_spans), len(offsets)).round()
    return pa.record_batch(
        {
            "bucket": targets.start + targets.step * target_indices[offsets[:-1]],
            "runs": to_binary_array(runs.records, offsets),
            "text": [
                compress(text) for text in np.split(data, run_starts[offsets[1:-1]])
            ],
            "settled": to_binary_array(resolved_spans, span_offsets),
        }
    )


def _unpack_messages(messages: pa.Table, order: SuffixOrder) -> tuple[Runs, np.ndarray]:
    """Deserialize the runs and resolved spans from message rows, skipping splitter rows."""
    decompress = zstandard.ZstdDecompressor().decompress
    records = flatten_column(messages["runs"].drop_null(), RUN_DTYPE)[0]
    data = np.frombuffer(
        b"".join(decompress(text.as_buffer()) for text in messages["text"].drop_null()),
        np.uint8,
    )
    return (
        Runs(records, lengths_to_offsets(order.sizes(records))[:-1], data),
        flatten_column(messages["settled"].drop_null(), SPAN_DTYPE)[0],
    )


def _route_first_hop(
    texts: DataFrame, splitters: DataFrame, order: SuffixOrder, targets: range
) -> DataFrame:
    coarse_splitters = _to_sorted_splitters(
        splitters.filter(col("bucket") % targets.step == 0).toArrow(), order
    )
    broadcast_splitters = texts.sparkSession.sparkContext.broadcast(coarse_splitters)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in order.cut(batch):
                yield _pack_messages(
                    *order.combine(chunk), order, broadcast_splitters.value, targets
                )

    return texts.mapInArrow(route_batches, _MESSAGE_SCHEMA)


def _route_next_hop(
    messages: DataFrame,
    splitters: DataFrame,
    order: SuffixOrder,
    total_suffixes: int,
    prev_stride: int,
    stride: int,
) -> DataFrame:
    """Repartition messages from ranges of ``prev_stride`` buckets into ranges of ``stride`` buckets."""

    def route_group(rows: pa.Table) -> pa.Table:
        # Sort so that a task retry produces identical messages regardless of input row order.
        rows, first_bucket = (
            rows.sort_by([("runs", "ascending"), ("settled", "ascending")]),
            rows["bucket"][0].as_py(),
        )
        runs, resolved_spans = _unpack_messages(rows, order)
        if not len(runs.at):
            return rows.drop_columns(["splitter", "lane"])[:0]
        targets = range(first_bucket, first_bucket + prev_stride, stride)
        return pa.table(
            _pack_messages(
                runs, resolved_spans, order, _to_sorted_splitters(rows, order), targets
            )
        )

    bucket = col("bucket")
    inner_splitters = splitters.filter(
        (bucket % stride == 0) & (bucket % prev_stride > 0)
    ).withColumn("bucket", bucket - bucket % prev_stride)
    message_salt = array(pmod(xxhash64("runs", spark_partition_id()), lit(prev_stride)))
    salts = when(col("splitter").isNull(), message_salt).otherwise(
        sequence(lit(0), lit(prev_stride - 1))
    )
    rows = messages.unionByName(inner_splitters, allowMissingColumns=True).withColumn(
        "lane", salts
    )
    return group_by_bucket(
        rows, "bucket", total_suffixes, lane=explode("lane")
    ).applyInArrow(route_group, _MESSAGE_SCHEMA)


def _sort_bucket(rows: pa.Table, order: SuffixOrder) -> pa.Table:
    (splitter_records, splitter_data), (runs, resolved_spans) = order.from_keys(
        _to_sorted_splitters(rows, order)
    ), _unpack_messages(rows, order)
    new_spans = order.repeats(
        np.concatenate([splitter_records, runs.records]),
        np.concatenate([splitter_data, runs.data]),
    )
    spans = np.concatenate([new_spans, resolved_spans])
    return pa.table({name: spans[name].astype(np.int64) for name in SPAN_DTYPE.names})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into the sorted array ``removed``."""
    doc_window = Window.partitionBy(*_DOC_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start") > prev_max_stop)
    numbered = flagged.withColumn("gaps", count_if("after_gap").over(doc_window))
    merged = numbered.groupBy(*_DOC_KEY_COLUMNS, "gaps").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    span = struct(
        col("start").cast("int").alias("start"), col("stop").cast("int").alias("stop")
    )
    return merged.groupBy(*_DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("removed")
    )


@frees_scratch
def mark_repeats(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Add ``removed``: the maximal UTF-8 byte spans ``[start, stop)`` that duplicate earlier text.

    A byte is included if it lies in a window of ``length`` bytes that also starts earlier, either in the same
    document or in one with a smaller ``doc_id``. Matches may overlap but never cross document boundaries. Matching
    compares bytes rather than hashes, and texts are never truncated.

    Null, empty and short texts get no spans. Null ids sort last, and rows with the same id are ordered by a
    checksum of their text. Duplicate rows are treated as one document and all get the same spans. Other columns
    pass through, but an existing ``removed`` column is replaced. Empty input returns no rows.
    """
    if not 1 <= length < 2**16:
        raise ValueError("The length must be between 1 and 65,535 bytes.")
    order = SuffixOrder(length)
    texts = ensure_deterministic(
        docs.select(
            *document_key_columns(), text_or_empty().cast("binary").alias("text")
        )
    )
    texts = texts.filter(F.length("text") >= length)
    total_suffixes = texts.agg(F.sum(_count_suffixes(order))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_suffixes / bucket_suffixes),
    )
    splitters = _sample_splitters(texts, order, total_suffixes, buckets)
    strides = plan_shuffle_strides(buckets)
    messages = _route_first_hop(texts, splitters, order, range(0, buckets, strides[0]))
    for prev_stride, stride in pairwise(strides):
        messages = _route_next_hop(
            messages, splitters, order, total_suffixes, prev_stride, stride
        )
    grouped = group_by_bucket(
        messages.unionByName(splitters, allowMissingColumns=True),
        "bucket",
        total_suffixes,
    )
    spans = grouped.applyInArrow(lambda rows: _sort_bucket(rows, order), _SPANS_SCHEMA)
    marked = lookup(
        docs.select(nest_document(), *document_key_columns()),
        materialize(_merge_spans(spans)),
        _DOC_KEY_COLUMNS,
        "left",
    )
    return unnest_document(marked, removed=coalesce("removed", array()))


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside the sorted ``spans``, as a string that may not be valid UTF-8."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
    )
    return array_join(segments, "")


def retained_bytes() -> Column:
    """Return the exact bytes outside the ``removed`` spans for a row of ``mark_repeats`` output."""
    return evaluate_once(
        text_or_empty().cast("binary"),
        lambda data: _bytes_outside_spans(data, col("removed")),
    ).cast("binary")


def retained_text() -> Column:
    """Like ``retained_bytes``, but return text and drop any partially removed character. Nulls are preserved."""

    def remove_aligned_spans(data: Column) -> Column:
        def find_char_boundary(position: Column, step: int) -> Column:
            def is_char_boundary(offset: Column) -> Column:
                return ~substr(data, offset + 1, lit(1)).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            candidates = [greatest(position + step * i, lit(0)) for i in range(4)]
            return coalesce(
                *(when(is_char_boundary(offset), offset) for offset in candidates),
                position,
            )

        def align_span(span: Column) -> Column:
            return struct(
                find_char_boundary(span["start"], -1).alias("start"),
                find_char_boundary(span["stop"], 1).alias("stop"),
            )

        return evaluate_once(
            transform("removed", align_span),
            lambda spans: _bytes_outside_spans(data, spans),
        )

    return when(
        col("text").isNotNull(),
        evaluate_once(col("text").cast("binary"), remove_aligned_spans),
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Replace ``text`` with the ``retained_text`` of ``mark_repeats``, and recompute ``n_chars`` where it changed.

    Documents that lose all their words are dropped. Unchanged documents are kept even if they have no words.
    """
    marked = mark_repeats(docs.select("doc_id", "text", nest_document()), length)
    is_unchanged = size("removed") == 0
    # The explode prevents Spark from re-evaluating the text expression in the filter.
    deduplicated = marked.withColumn(
        "text",
        explode(array(when(is_unchanged, col("text")).otherwise(retained_text()))),
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(
            is_unchanged, col("document.n_chars")
        ).otherwise(F.length("text"))
    return unnest_document(
        deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        **updated_columns,
    )
