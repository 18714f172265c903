"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into a binary column, four little-endian bytes each, which Spark moves far faster than an array.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from fairweather.llm.documents import valid_utf8_text
from fairweather.llm.ragged import to_binary_array, flatten_column, rebatch_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_BATCH_BYTES = 8 << 20
# Limits on the per-task fragment cache and on the batch size of each tokenizer call.
_MOST_REMEMBERED = 600_000
_MAX_CACHED_LENGTH = 64
_FRAGMENTS_PER_CALL = 2_000
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Only a special token can contain both a letter and one of these characters. Special tokens must look like
# <|endoftext|>, so that they are never split across fragments.
_PUNCTUATION = b"!\"#$%&'()*+,-.:;=?@[]{}"
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
# The symbol for the NUL byte in a byte-level vocabulary.
_NUL_SYMBOL = "Ā"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _supports_fragment_encoding(definition: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, where encoding by fragment gives the same ids as the whole text."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _NUL_SYMBOL in token] == [_NUL_SYMBOL]
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"]) and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


class _CachingEncoder:
    """Encodes texts in fragments, calling the tokenizer only on cache misses.

    With ``by_words``, texts are split at word ends and after single newlines. Otherwise each text is one fragment.
    """

    def __init__(self, definition: str, by_words: bool) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.normalizer = ByteLevel()
        self._by_words = by_words
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            # U+00C0 to U+07FF take two bytes in UTF-8 and are never whitespace. Up to U+00FF, all are letters
            # except the multiplication and division signs.
            ends_word = (data > 0x20) & (data < 0x7F)
            ends_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            ends_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            ends_letter[1:] |= (
                (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            )
            is_punctuation = np.frombuffer(
                data[1:]
                .tobytes()
                .translate(bytes(byte in _PUNCTUATION for byte in range(256))),
                bool,
            )
            is_line_break = ends_word[:-1] & (data[1:] == ord("\n"))
            is_boundary[1 : len(data)] = (
                is_line_break
                | (ends_word[:-1] & (data[1:] == ord(" ")))
                | (ends_letter[:-1] & is_punctuation)
            )
            is_boundary[2 : len(data)] |= is_line_break[:-1] & (
                ends_word[2:] | (data[2:] == 0xC3)
            )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of_any(self, fragments: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        """Encode plain words in NUL-delimited chunks, skipping pre-tokenization, which is half the cost."""
        chunks = [
            "\0".join(words[start : start + 100]) + "\0"
            for start in range(0, len(words), 100)
        ]
        encodings = self._merges_only.encode_batch_fast(
            chunks, add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        )
        nul_positions = np.flatnonzero(ids == self._tokenizer.token_to_id(_NUL_SYMBOL))
        return to_binary_array(
            np.delete(ids, nul_positions),
            np.append(0, nul_positions - np.arange(len(nul_positions))),
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.string())
        is_word = (
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._by_words
        )
        groups = (
            (texts.filter(~is_word), self._ids_of_any),
            (texts.filter(is_word), self._ids_of_words),
        )
        encoded_chunks = [
            encode_fn(
                group[start : start + _FRAGMENTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for group, encode_fn in groups
            for start in range(0, len(group), _FRAGMENTS_PER_CALL)
        ]
        return pa.concat_arrays([fragments[:0], *encoded_chunks]).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _remember(self, fragments: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to appear early, so keep the older half when the cache overflows.
        n_retained = (
            len(fragments)
            if len(fragments) <= _MOST_REMEMBERED
            else _MOST_REMEMBERED // 2
        )
        is_short = pc.less_equal(
            pc.binary_length(fragments[:n_retained]), _MAX_CACHED_LENGTH
        )
        self._known, self._known_ids = fragments[:n_retained].filter(is_short), ids[
            :n_retained
        ].filter(is_short)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, bounds = flatten_column(texts)
        split_offsets = self._cuts(data, bounds)
        n_cached = len(self._known)
        # Dictionary encoding orders values by first occurrence, so new fragments come after the cached ones.
        fragments = pc.dictionary_encode(
            pa.concat_arrays([self._known, to_binary_array(data, split_offsets)])
        )
        distinct_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(fragments.dictionary[n_cached:])]
        )
        self._remember(fragments.dictionary, distinct_ids)
        ids, fragment_bounds = flatten_column(
            distinct_ids.take(fragments.indices[n_cached:]), TOKEN_ID_DTYPE
        )
        return ids, fragment_bounds[np.searchsorted(split_offsets, bounds)]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token, ``end_id``, appended to every document."""

    definition: Broadcast
    by_words: bool
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Read a local tokenizer JSON file and broadcast it to the executors."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            spark.sparkContext.broadcast(definition),
            _supports_fragment_encoding(json.loads(definition)),
            end_id,
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode ``select_tokenizer_input`` batches into batches of ``doc_id`` and ``ids``. Runs on executors."""
        encoder = None
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            encoder = encoder or _CachingEncoder(self.definition.value, self.by_words)
            ids, bounds = encoder.encode(batch["text"])
            terminated_ids = to_binary_array(
                np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def select_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that ``Vocabulary.encode`` expects."""
    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, ending in ``end_id``. Null or empty text gives only that id."""
    return select_tokenizer_input(docs).mapInArrow(
        vocabulary.encode, "doc_id bigint, ids binary"
    )
