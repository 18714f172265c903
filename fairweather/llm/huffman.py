"""Canonical, length-limited Huffman coding for token ids.

Codes are written most significant bit first, and each document is zero-padded to a byte boundary. Its ids
are split into fixed-size blocks, and the starting bit offset of each block is stored as a checkpoint. Blocks
can therefore be decoded independently, and all blocks in a batch are decoded in lockstep.
"""

from dataclasses import dataclass

import numpy as np

from fairweather.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    ranges,
    sliding_uint64_view,
)

# Bounds the size of the decoding table, which has 2**n entries when the longest code has n bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits for the given symbol counts.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). A single symbol gets a one-bit code.
    """
    n_symbols = len(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or n_symbols > 2**max_length:
        raise ValueError(
            f"The limit must be at most {MAX_CODE_LENGTH} bits and leave room for {n_symbols} codes."
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)
    symbols_by_count = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[symbols_by_count]
    items, is_leaf_by_level = leaves[:0], []
    for _ in range(max_length):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        is_leaf_by_level.append(order < n_symbols)
    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[symbols_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class EncodedBatch:
    """Encoded bytes and checkpoints for a batch, each stored as a flat array with per-document offsets."""

    data: np.ndarray
    data_bounds: np.ndarray
    checkpoints: np.ndarray
    checkpoint_bounds: np.ndarray


class HuffmanCode:
    """A canonical Huffman code for ``ids`` with the given code ``lengths``, assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int) -> None:
        order = np.lexsort((ids, lengths))
        ids = ids[order].astype(np.uint32)
        lengths = lengths[order].astype(np.int64)
        self._block_ids = block_ids
        self._longest = int(lengths.max(initial=1))
        entry_counts = 1 << (self._longest - lengths)
        self._id_table = np.repeat(ids, entry_counts)
        self._length_table = np.repeat(lengths.astype(np.uint8), entry_counts)
        # Codes are left-aligned in a 64-bit word.
        self._code_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self._code_of[ids] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        self._length_of = np.zeros(len(self._code_of), np.uint8)
        self._length_of[ids] = lengths

    def _blocks(self, n_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block count per document, and each block's document index and token offset in that document."""
        n_blocks = -(-n_ids // self._block_ids)
        return (
            n_blocks,
            lengths_to_row_ids(n_blocks),
            ranges(0, n_blocks) * self._block_ids,
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode a batch of documents, given as a flat array of ``ids`` with per-document ``offsets``."""
        if (
            ids.max(initial=0) >= len(self._length_of)
            or not (lengths := self._length_of.take(ids)).all()
        ):
            raise ValueError("An id has no code.")
        n_ids = np.diff(offsets)
        bit_offsets = lengths_to_offsets(lengths)
        doc_bit_offsets = bit_offsets[offsets]
        data_bounds = lengths_to_offsets(-(-np.diff(doc_bit_offsets) // 8))
        n_blocks, doc_indices, block_starts = self._blocks(n_ids)
        checkpoints = (
            bit_offsets[offsets[doc_indices] + block_starts]
            - doc_bit_offsets[doc_indices]
        )

        # Write each code into a 64-bit window starting at its 32-bit word; the low half carries into the next word.
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * data_bounds[:-1] - doc_bit_offsets[:-1], n_ids
        )
        windows = np.zeros(data_bounds[-1] // 4 + 1, np.uint64)
        np.add.at(
            windows,
            bit_positions >> 5,
            self._code_of.take(ids) >> (bit_positions.astype(np.uint8) & 31),
        )
        words = (windows >> np.uint64(32)).astype(np.uint32)
        words[1:] |= windows[:-1].astype(np.uint32)
        data = words.astype(">u4").view(np.uint8)[: data_bounds[-1]]
        return EncodedBatch(
            data, data_bounds, checkpoints, lengths_to_offsets(n_blocks)
        )

    def decode(self, encoded: EncodedBatch, n_ids: np.ndarray) -> np.ndarray:
        """Decode ``n_ids`` ids from each document's first checkpoint into a flat array, skipping unneeded blocks."""
        _, doc_indices, block_starts = self._blocks(n_ids)
        checkpoints = encoded.checkpoints[
            encoded.checkpoint_bounds[doc_indices] + block_starts // self._block_ids
        ]
        block_sizes = np.minimum(n_ids[doc_indices] - block_starts, self._block_ids)
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_positions = (8 * encoded.data_bounds[doc_indices] + checkpoints)[
            longest_first
        ]
        active_counts = np.searchsorted(
            -block_sizes[longest_first], -np.arange(block_sizes.max(initial=0))
        )

        stream = sliding_uint64_view(encoded.data, ">i8")
        decoded = np.empty((len(active_counts), len(block_sizes)), np.uint32)
        for step, n_active in enumerate(active_counts):
            bit_positions = bit_positions[:n_active]
            table_indices = stream[bit_positions >> 3] >> (
                64 - self._longest - (bit_positions & 7)
            ) & ((1 << self._longest) - 1)
            decoded[step, :n_active] = self._id_table.take(table_indices)
            bit_positions += self._length_table.take(table_indices)
        return decoded.T[np.argsort(longest_first)][
            np.arange(len(active_counts)) < block_sizes[:, None]
        ]
