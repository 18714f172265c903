"""64-bit hashing of words and word n-grams in batches of texts. Hashes are stable across tasks and runs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fairweather.llm.ragged import lengths_to_offsets, ranges

# 2**64 divided by the golden ratio: an odd multiplier that diffuses low bits into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order and the word count per text. A-Z is lowercased first."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(tokens.flatten().cast(pa.binary()))
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        ]
    )
    return hashes[indices[is_word]], counts


def hash_shingles(
    hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text, given ``hash_words`` output.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], n_words)] = hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        shingles = mix64(shingles + padded[step : step + len(shingles)])
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return shingles[ranges(offsets[:-1], counts)], counts
