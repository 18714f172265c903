"""Sparse feature hashing over batches of texts, used by the linear models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairweather.llm.ragged import lengths_to_offsets, flatten_column, find_run_offsets

# Approximate batch size in bytes, which also caps a batch at 2**11 texts (see ``slice_by_bytes``).
BATCH_BYTES = 1 << 18
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# 2**32 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: parallel ``row``, ``feature`` and ``value`` arrays sorted by row."""

    n_rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseRows":
        """Build a sparse matrix from the nonzero entries of a dense one."""
        return cls(len(dense), *np.nonzero(dense), dense[dense != 0])

    def spans(self) -> Iterator[slice]:
        """Return an iterator over the slices that select each row's entries."""
        return starmap(
            slice, pairwise(np.searchsorted(self.row, np.arange(self.n_rows + 1)))
        )

    def lines(self, width: int = N_FEATURES) -> Iterator[np.ndarray]:
        """Yield each row as a dense vector."""
        for span in self.spans():
            dense_row = np.zeros(width, self.value.dtype)
            dense_row[self.feature[span]] = self.value[span]
            yield dense_row

    def times(self, weights: Iterable[np.ndarray]) -> np.ndarray:
        """Return the dot product of each row with each vector in ``weights``."""
        dot_products = [
            np.bincount(self.row, self.value * vector.take(self.feature), self.n_rows)
            for vector in weights
        ]
        return np.stack(dot_products, axis=1)

    def unit_length(self, value: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values, with each nonzero row L2-normalized."""
        norms = np.sqrt(np.bincount(self.row, value * value, self.n_rows))
        return SparseRows(
            self.n_rows,
            self.row,
            self.feature,
            value / np.maximum(norms, 1e-12).take(self.row),
        )


def encode_cell_keys(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index and the top bits of its 32-bit hash into a single key that sorts by row."""
    return row_ids.astype(np.uint32, copy=False) << np.uint32(
        FEATURE_BITS
    ) | hashes >> np.uint32(32 - FEATURE_BITS)


def count_cell_keys(n_rows: int, cell_keys: np.ndarray) -> SparseRows:
    """Build a sparse count matrix from keys produced by ``encode_cell_keys``."""
    sorted_keys = np.sort(cell_keys)
    bounds = find_run_offsets(sorted_keys)
    return _sparse_rows_from_keys(n_rows, sorted_keys[bounds[:-1]], np.diff(bounds))


def _sparse_rows_from_keys(
    n_rows: int, unique_keys: np.ndarray, counts: np.ndarray
) -> SparseRows:
    unique_keys = unique_keys.astype(np.int64)
    return SparseRows(
        n_rows,
        unique_keys >> FEATURE_BITS,
        unique_keys & (N_FEATURES - 1),
        counts.astype(float),
    )


def sum_sparse_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    """Return the element-wise sum of sparse matrices with the same number of rows."""
    cell_keys = np.concatenate(
        [matrix.row << FEATURE_BITS | matrix.feature for matrix in matrices]
    )
    order = np.argsort(cell_keys, kind="stable")
    run_starts = find_run_offsets(cell_keys[order])[:-1]
    values = np.add.reduceat(
        np.concatenate([matrix.value for matrix in matrices])[order], run_starts
    )
    return _sparse_rows_from_keys(
        matrices[0].n_rows, cell_keys[order[run_starts]], values
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and per-text offsets."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    code_points = np.frombuffer(
        flatten_column(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def count_ngrams(
    symbols: np.ndarray, bounds: np.ndarray, orders: Sequence[int]
) -> SparseRows:
    """Count the hashed n-grams in each row of ``symbols``. Very long rows are processed in chunks."""
    n_rows = len(bounds) - 1
    row_ids = np.repeat(np.arange(n_rows, dtype=np.uint32), np.diff(bounds))
    total = None
    for start in range(0, max(len(symbols), 1), _CHARS_AT_ONCE):
        chunk = slice(start, start + _CHARS_AT_ONCE + max(orders) - 1)
        chars, chunk_rows = symbols[chunk], row_ids[chunk]
        hashes = np.ones(min(len(chars), _CHARS_AT_ONCE), np.uint32)
        cell_keys = []
        for offset in range(max(orders)):
            n_grams = max(0, min(len(hashes), len(chars) - offset))
            hashes = hashes[:n_grams]
            hashes = (
                hashes ^ hashes >> np.uint32(15) ^ chars[offset : offset + n_grams]
            ) * _GOLDEN_RATIO_32
            if offset + 1 in orders:
                cell_keys.append(
                    encode_cell_keys(chunk_rows[:n_grams], hashes)[
                        chunk_rows[:n_grams] == chunk_rows[offset : offset + n_grams]
                    ]
                )
        counts = count_cell_keys(n_rows, np.concatenate(cell_keys))
        total = counts if total is None else sum_sparse_rows([total, counts])
    return total
