"""Pack tokenized documents into training windows by Karmarkar-Karp multiway differencing.

Each document fills as many full windows as it can, and its remainder is buffered with other remainders in a cell.
Differencing splits the cell into near-equal windows, adding windows whenever one overflows. Cells are built while
streaming each partition, so tokens are never shuffled and large sources or duplicate groups cause no skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairweather.llm.differencing import partition_by_differencing
from fairweather.llm.scratch import ensure_deterministic
from fairweather.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, select_tokenizer_input

_PIECES_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, ids binary, length bigint, sequence_id bigint, offset bigint"
_SEQUENCES_SCHEMA = "sequence_id bigint, input_ids array<int>, doc_ids array<bigint>, lengths array<int>"
_PIECES_PER_CELL = 1024
_WINDOWS_PER_BATCH = 512
# A sequence id holds a per-partition counter in this many low bits, and the input partition id in the high bits.
_SERIAL_BITS = 33


class Piece(NamedTuple):
    """A contiguous slice of token ``ids``, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of up to ``length`` tokens starting at ``offset``."""
        ids = self.ids[
            offset
            * TOKEN_ID_DTYPE.itemsize : (offset + length)
            * TOKEN_ID_DTYPE.itemsize
        ]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


def pack_cell(
    pieces: Iterable[Piece], capacity: int, max_padding: float, min_piece: int = 1
) -> list[list[Piece]]:
    """Bin-pack pieces into windows of at most ``capacity`` tokens. No piece may be longer than ``capacity``.

    The window count starts at its lower bound and increases whenever a window overflows. Once more windows
    would exceed ``max_padding``, the pieces do not fit well as they are, so the overflow is also split off into
    new pieces that fill the gaps in the next attempt. A split never leaves fewer than ``min_piece`` tokens on
    either side. If no split is possible, the window count keeps increasing.
    """
    pieces = list(pieces)
    total_tokens = sum(piece.length for piece in pieces)
    n_windows = min_windows = math.ceil(total_tokens / capacity)
    # Gaps shorter than min_piece cannot be filled by a split, and average half that length.
    target_fill = capacity - max(capacity * max_padding, (min_piece - 1) / 2)
    window_budget = (
        max(min_windows, total_tokens / target_fill) if target_fill > 0 else math.inf
    )
    while pieces:
        lengths = [piece.length for piece in pieces]
        assignments = partition_by_differencing(lengths, n_windows)
        windows: list[list[Piece]] = [[] for _ in range(n_windows)]
        for piece, window_index in zip(pieces, assignments.tolist(), strict=True):
            windows[window_index].append(piece)
        overflows = np.maximum(
            np.bincount(assignments, lengths, n_windows).astype(int) - capacity, 0
        )
        if not overflows.any():
            return [window for window in windows if window]
        # Scale the step with the windows already added, or pieces just over half a window take hundreds of attempts.
        next_n_windows = n_windows + max(
            math.ceil(overflows.sum() / capacity), (n_windows - min_windows) // 16
        )
        if next_n_windows > window_budget:
            window_overflows = zip(windows, overflows.tolist(), strict=True)
            pieces = [
                piece
                for window, overflow in window_overflows
                for piece in _trim_window(window, overflow, min_piece)
            ]
        n_windows = (
            next_n_windows
            if len(pieces) == len(lengths)
            else max(n_windows, int(window_budget))
        )
    return []


def _trim_window(window: list[Piece], overflow: int, min_piece: int) -> list[Piece]:
    """Split ``overflow`` tokens off the window's longest piece: at least ``min_piece``, and at most half the piece."""
    if not overflow or max(piece.length for piece in window) < 2 * min_piece:
        return window
    *others, longest = sorted(window, key=lambda piece: piece.length)
    tail_length = min(max(overflow, min_piece), longest.length // 2)
    return [
        *others,
        longest.part(0, longest.length - tail_length),
        longest.part(longest.length - tail_length, tail_length),
    ]


class SequencePacker:
    """Packs documents into windows of ``capacity`` tokens, with a padding fraction of at most ``max_padding``.

    Each task may add one partially filled window beyond that limit. Windows are also added to avoid tiny fragments:
    a split made to reduce padding leaves at least ``min_piece`` tokens on either side (by default 32 of 1024), so
    multi-piece windows may be short by about half that. A ``max_padding`` of 1 disables such splits.

    Packing is deterministic across retries, but depends on the input partitioning.

    Every token of every row is packed exactly once. Duplicate rows are packed once per occurrence, and null ids stay
    null in ``doc_id``. A null or empty text yields only the end-of-document token, and a long one spans many windows.
    Equal-length pieces are taken in input order. Only ``doc_id`` and ``text`` are read. Empty input gives no rows.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        capacity: int = 1024,
        max_padding: float = 0.01,
        min_piece: int | None = None,
    ) -> None:
        min_piece = math.ceil(capacity / 32) if min_piece is None else min_piece
        if min(capacity, min_piece) < 1 or not 0 <= max_padding <= 1:
            raise ValueError(
                "A window and a piece must hold an id, and the padding is a share from 0 to 1."
            )
        self._vocabulary = vocabulary
        self._capacity = capacity
        self._pack_cell = partial(
            pack_cell, capacity=capacity, max_padding=max_padding, min_piece=min_piece
        )

    def _windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        buffer: list[Piece] = []
        for batch in self._vocabulary.encode(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
            ):
                document = Piece(doc_id, len(ids) // TOKEN_ID_DTYPE.itemsize, 0, ids)
                for offset in range(0, document.length, self._capacity):
                    piece = document.part(offset, self._capacity)
                    if piece.length == self._capacity:
                        yield [piece]
                    else:
                        buffer.append(piece)
                # Keep one full cell buffered so that the task's last cell is not undersized.
                if len(buffer) == 2 * _PIECES_PER_CELL:
                    yield from self._pack_cell(buffer[:_PIECES_PER_CELL])
                    del buffer[:_PIECES_PER_CELL]
        yield from self._pack_cell(buffer)

    def _packed(
        self,
        docs: DataFrame,
        to_rows: Callable[[int, list[Piece]], Iterator],
        schema: str,
    ) -> DataFrame:
        """Pack each partition, and convert each window to output rows with ``to_rows(sequence_id, pieces)``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            indexed_windows = enumerate(
                self._windows(chain([first_batch], batches)),
                first_batch["partition"][0].as_py() << _SERIAL_BITS,
            )
            while rows := [
                row
                for window in islice(indexed_windows, _WINDOWS_PER_BATCH)
                for row in to_rows(*window)
            ]:
                yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

        return (
            ensure_deterministic(select_tokenizer_input(docs))
            .withColumn("partition", spark_partition_id())
            .mapInArrow(pack_partition, schema)
        )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``Piece``, with its ``length``, its ``sequence_id`` and its ``offset`` in that sequence.

        Sequence ids are unique but not consecutive.
        """

        def to_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
            offset = 0
            for piece in window:
                yield *piece, piece.length, sequence_id, offset
                offset += piece.length

        return self._packed(docs, to_rows, _PIECES_SCHEMA)

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one training row per window: padded ``input_ids``, and its pieces' ``doc_ids`` and ``lengths``."""

        def to_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
            ids = np.frombuffer(
                b"".join(piece.ids for piece in window), TOKEN_ID_DTYPE
            ).astype(np.int32)
            padded_ids = np.pad(
                ids, (0, self._capacity - len(ids)), constant_values=pad_id
            )
            yield sequence_id, padded_ids, [piece.doc_id for piece in window], [
                piece.length for piece in window
            ]

        return self._packed(docs, to_rows, _SEQUENCES_SCHEMA)
