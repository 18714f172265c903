"""Huffman-coded token id files, sorted by ``doc_id``, with random access by token offset.

A dataset is a directory of three Parquet tables, so Spark's commit protocol handles executor failures:

* ``code``: the code ``length`` of every observed ``id``, which determines the canonical Huffman codes, and
  ``block_ids``, the number of tokens between two checkpoints.
* ``documents``: each document's ``doc_id``, ``n_tokens``, encoded ``bits`` and ``checkpoints`` (see ``huffman``),
  its partition (``part``) and its token offset within it (``before``). File name order matches ``doc_id`` order.
* ``parts``: each partition's global token offset, ``part_start``. It is written last and marks the dataset complete.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    substr,
    when,
    xxhash64,
)

from fairweather.llm.huffman import EncodedBatch, HuffmanCode, compute_code_lengths
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_column,
    rebatch_by_bytes,
)
from fairweather.llm.scratch import materialize
from fairweather.llm.tokens import TOKEN_ID_DTYPE
from fairweather.operators.joins import lookup
from fairweather.session import get_shuffle_partitions

_CODEBOOK_SCHEMA = "id bigint, length bigint, block_ids bigint"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary, part int"
)
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, before bigint"
_PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint"
_SORT_KEY_COLUMNS = ["id_key", "tie"]
_IDS_PER_BATCH = 1 << 20
_PART_BYTES = 256 << 20
_SAMPLES_PER_PART = 64


def _count_partition_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in rebatch_by_bytes(
        batches, "ids", _IDS_PER_BATCH * TOKEN_ID_DTYPE.itemsize
    ):
        updated_counts = np.bincount(
            flatten_column(batch["ids"], TOKEN_ID_DTYPE)[0], minlength=len(counts)
        )
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": observed_ids, "count": counts[observed_ids]})


def count_token_ids(tokens: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``id`` in the ``ids`` column. Each task shuffles at most one row per id."""
    partial_counts = tokens.select("ids").mapInArrow(
        _count_partition_ids, "id bigint, count bigint"
    )
    return partial_counts.groupBy("id").agg(F.sum("count").alias("count"))


def _build_sort_key() -> list[Column]:
    """Build the ``_SORT_KEY_COLUMNS``. A flag bit above the checksum sorts a null ``doc_id`` after even the maximum."""
    tiebreaker = crc32("ids") + when(col("doc_id").isNull(), 1 << 32).otherwise(0)
    return [coalesce("doc_id", lit(2**63 - 1)).alias("id_key"), tiebreaker.alias("tie")]


def _extract_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [rows[name].to_numpy() for name in _SORT_KEY_COLUMNS], names=_SORT_KEY_COLUMNS
    )


def _compute_range_bounds(tokens: DataFrame, n_partitions: int) -> np.ndarray:
    """Sample the sort keys to find range bounds for ``n_partitions``. A skewed key can bound several partitions.

    Spark's built-in range partitioning would encode every document a second time just to sample it.
    """
    keys = tokens.select(*_SORT_KEY_COLUMNS)
    fraction = min(1.0, _SAMPLES_PER_PART * n_partitions / max(1, keys.count()))
    sample = np.sort(_extract_sort_keys(keys.sample(fraction, seed=0).toArrow()))
    return (
        sample[np.arange(1, n_partitions) * len(sample) // n_partitions]
        if len(sample)
        else sample
    )


def _assign_range_partitions(
    batch: pa.RecordBatch, range_bounds: np.ndarray
) -> np.ndarray:
    """Return each row's partition id. ``salt`` spreads duplicates over the ranges their key spans, preserving order."""
    first, last = (
        np.searchsorted(range_bounds, _extract_sort_keys(batch), side)
        for side in ("left", "right")
    )
    return (first + batch["salt"].to_numpy() % (last - first + 1)).astype(np.int32)


def _add_token_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["n_tokens"].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("before", pa.array(offsets[:-1]))


class TokenFiles:
    """Reader and writer for the token dataset in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/{name}")

    def _code(self) -> Broadcast:
        """Broadcast the constructor arguments of the stored ``HuffmanCode``. They are bounded by vocabulary size."""
        ids, lengths, block_ids = (
            column.to_numpy()
            for column in self._table("code", _CODEBOOK_SCHEMA).toArrow().columns
        )
        return self._spark.sparkContext.broadcast(
            (ids, lengths, int(block_ids.max(initial=1)))
        )

    def write(
        self, tokens: DataFrame, max_code_length: int = 20, block_ids: int = 256
    ) -> None:
        """Write the ``doc_id`` and ``ids`` rows produced by ``tokenize``. The dataset must not already exist.

        All files share one codebook, built from global token counts. Every row is written, regardless of length.
        A null ``doc_id`` sorts last, ties on ``doc_id`` are broken by a checksum of ``ids``, and duplicate rows
        are adjacent. A skewed or null ``doc_id`` can span multiple files. Null ``ids`` are stored as empty,
        and other columns are ignored. Empty input produces a dataset with no documents.
        """
        tokens = tokens.select(
            col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
        )
        tokens = materialize(tokens.select("*", *_build_sort_key()))
        counts = count_token_ids(tokens).toArrow().sort_by("id")
        lengths = compute_code_lengths(counts["count"].to_numpy(), max_code_length)
        codebook = pa.table(
            {
                "id": counts["id"],
                "length": lengths,
                "block_ids": np.full(len(lengths), block_ids),
            }
        )
        self._spark.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(
            1
        ).write.parquet(f"{self._path}/code")
        code_args = self._code()
        n_bytes = lengths @ counts["count"].to_numpy() / 8
        range_bounds = _compute_range_bounds(
            tokens,
            max(get_shuffle_partitions(self._spark), math.ceil(n_bytes / _PART_BYTES)),
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(*code_args.value)
            for batch in rebatch_by_bytes(batches, "ids", _IDS_PER_BATCH):
                ids, offsets = flatten_column(batch["ids"], TOKEN_ID_DTYPE)
                encoded = code.encode(ids, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "checkpoints": pa.ListArray.from_arrays(
                            encoded.checkpoint_bounds, encoded.checkpoints
                        ),
                        "bits": to_binary_array(encoded.data, encoded.data_bounds),
                        "part": _assign_range_partitions(batch, range_bounds),
                        "tie": batch["tie"],
                    }
                )

        salted = tokens.withColumn("salt", xxhash64(monotonically_increasing_id()))
        partitioned = salted.mapInArrow(
            encode_partition, f"{_ENCODED_SCHEMA}, tie bigint"
        ).repartitionById(len(range_bounds) + 1, "part")
        ordered = partitioned.sortWithinPartitions(
            asc_nulls_last("doc_id"), "tie"
        ).drop("tie")
        with_offsets = ordered.mapInArrow(_add_token_offsets, _DOCUMENTS_SCHEMA)
        with_offsets.write.parquet(f"{self._path}/documents", compression="none")

        part_sizes = sorted(
            self._table("documents", _DOCUMENTS_SCHEMA)
            .groupBy("part")
            .sum("n_tokens")
            .collect()
        )
        part_starts = accumulate((size for _, size in part_sizes), initial=0)
        parts = [
            (part, start, size)
            for (part, size), start in zip(part_sizes, part_starts, strict=False)
        ]
        self._spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
            f"{self._path}/parts"
        )

    def _located(self, parts: DataFrame) -> DataFrame:
        documents = lookup(self._table("documents", _DOCUMENTS_SCHEMA), parts, ["part"])
        return documents.withColumn("start", col("part_start") + col("before"))

    def _decoded(self, documents: DataFrame, code_args: Broadcast) -> DataFrame:
        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(*code_args.value)
            for batch in rebatch_by_bytes(batches, "bits", _IDS_PER_BATCH):
                n_tokens = batch["n_tokens"].to_numpy()
                checkpoints = batch["checkpoints"]
                offsets = lengths_to_offsets(
                    pc.list_value_length(checkpoints).to_numpy()
                )
                ids = code.decode(
                    EncodedBatch(
                        *flatten_column(batch["bits"]),
                        checkpoints.flatten().to_numpy(),
                        offsets,
                    ),
                    n_tokens,
                )
                ids = to_binary_array(
                    ids.astype(TOKEN_ID_DTYPE, copy=False), lengths_to_offsets(n_tokens)
                )
                yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )

        projected = documents.select(
            "doc_id", "start", "n_tokens", "checkpoints", "bits"
        )
        return projected.mapInArrow(
            decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
        return self._decoded(
            self._located(self._table("parts", _PARTS_SCHEMA)), self._code()
        )

    def read_range(self, start_offset: int, end_offset: int) -> DataFrame:
        """Like ``read``, but trim the documents to the global token range ``[start_offset, end_offset)``.

        Only files that overlap the range are scanned, and only blocks that overlap it are decoded.
        """
        code_args = self._code()
        block_ids = code_args.value[2]
        start = col("start")
        n_tokens = col("n_tokens")
        parts = self._table("parts", _PARTS_SCHEMA)
        parts = parts.filter(
            (col("part_start") < end_offset)
            & (col("part_start") + col("part_tokens") > start_offset)
        )
        min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
        overlap = least(start + n_tokens, lit(end_offset)) - greatest(
            start, lit(start_offset)
        )
        skipped_blocks = floor(greatest(start_offset - start, lit(0)) / block_ids).cast(
            "int"
        )
        blocks = self._located(parts).filter(
            col("part").between(min_part, max_part) & (overlap > 0)
        )
        blocks = blocks.select(
            "doc_id",
            (start + skipped_blocks * block_ids).alias("start"),
            (least(n_tokens, end_offset - start) - skipped_blocks * block_ids).alias(
                "n_tokens"
            ),
            F.slice("checkpoints", skipped_blocks + 1, F.size("checkpoints")).alias(
                "checkpoints"
            ),
            "bits",
        )
        skipped_bytes = (
            greatest(start_offset - start, lit(0)) * TOKEN_ID_DTYPE.itemsize
        ).cast("int")
        return self._decoded(blocks, code_args).select(
            "doc_id",
            greatest(start, lit(start_offset)).alias("start"),
            overlap.alias("n_tokens"),
            substr("ids", skipped_bytes + 1).alias("ids"),
        )
