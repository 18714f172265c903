"""Tokenize a batch of texts into offsets within a single buffer, without creating a Python object per term."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairweather.llm.ragged import to_binary_array, lengths_to_offsets, flatten_column


class TermSpans(NamedTuple):
    """Term offsets into a shared buffer. Term ``i`` is ``data[starts[i] : stops[i]]``; all other bytes are zero.

    Text ``t`` starts at byte ``offsets[t]`` and contains the terms with indices in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> pa.Array:
        """Return the bytes of each term as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != 0], lengths_to_offsets(self.stops - self.starts)
        )


def find_terms(texts: pa.Array | pa.ChunkedArray, extra_chars: str = "") -> TermSpans:
    """Tokenize UTF-8 texts into runs of ASCII letters, non-ASCII characters and ``extra_chars``, lowercasing A-Z."""
    term_bytes = (string.ascii_letters + extra_chars).encode()
    translation_table = bytes(
        byte if byte in term_bytes or byte > 0x7F else 0 for byte in range(256)
    ).lower()
    # Append a zero byte to each text so that its last term does not merge with the next text's first term.
    raw, offsets = flatten_column(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\0")
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    starts, stops = (
        np.flatnonzero(np.diff(data != 0, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TermSpans(data, starts, stops, offsets, np.searchsorted(starts, offsets))
