"""Build each document's set of word shingles, in a global order that puts rare shingles first.

A corpus has about one shingle per word, and most occur once. Counting them as Spark rows and joining the
counts back would shuffle many times the size of the text. Instead, blocks of documents exchange requests and
responses with hash buckets:

1. Each block counts its shingles locally and sends each distinct shingle to its hash bucket.
2. Each bucket sums the counts and responds with a token for every shingle found in two or more documents.
3. Each block assigns the tokens to the documents that contain those shingles.

A block sends one row per bucket and includes each shingle once regardless of frequency, so there are no hot
keys. Tokens sort by document frequency. A shingle unique to one document cannot match and is only counted.

With very many buckets, requests go through a multi-hop shuffle (see ``buckets.plan_shuffle_strides``). A relay
collects the requests for a range of buckets, forwards them as if it were a block, and later routes each response
back to its requester.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from fairweather.llm.buckets import group_by_bucket, plan_shuffle_strides
from fairweather.llm.documents import (
    document_key_columns,
    total_text_bytes,
    text_or_empty,
)
from fairweather.llm.hashing import mix64, hash_shingles, hash_words
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_column,
    lengths_to_row_ids,
    ranges,
    rebatch_by_bytes,
    find_run_offsets,
)
from fairweather.llm.scratch import ensure_deterministic
from fairweather.session import get_shuffle_partitions

# Target bytes of input text per block and per bucket. A block has fewer than 2**16 documents.
_BLOCK_BYTES = 4 << 20
# ``first`` is the index of a row's first shingle among the distinct shingles of its block.
_MESSAGE_SCHEMA = (
    "bucket bigint, block bigint, first bigint, shingles binary, details binary"
)
_SENDER_COLUMNS = ["bucket", "block", "first"]
_SETS_SCHEMA = "row bigint, doc_id bigint, id_key bigint, text_key bigint, n_shingles bigint, digest binary, shared array<bigint>"
# Sentinel value of ``first`` for the message a block sends itself to carry its state across shuffles.
_STATE_MARKER = -1
# Within a bucket, a shingle is identified by the low six bytes of its hash.
_SHORT_HASH_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_SERIAL_BITS = 47
# A relay's ``block`` id stores its hop number above this many bits. For a document block, those bits are 0.
_HOP_SHIFT = 59


def _serialize_arrays(columns: dict[str, pa.Array | np.ndarray]) -> bytes:
    """Serialize named arrays, which may differ in length, to a compressed Arrow IPC stream."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(frozen: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(frozen).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}


def _build_messages(*columns: ArrayLike) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["bucket", "block", "first", "shingles", "details"]
    )


def _build_inverted_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of ``texts``, their document frequencies and their posting lists."""
    hashes, counts = hash_shingles(*hash_words(texts), width)
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    postings = np.sort(
        lengths_to_row_ids(np.diff(run_offsets)) << 16
        | lengths_to_row_ids(counts)[order]
    )
    postings = postings[find_run_offsets(postings)[:-1]]
    return (
        hashes[order[run_offsets[:-1]]],
        np.bincount(postings >> 16).astype(np.uint16),
        postings.astype(np.uint16),
    )


def _build_state_message(
    block_id: int, columns: dict[str, pa.Array | np.ndarray]
) -> pa.RecordBatch:
    return _build_messages(
        [-1 - block_id],
        [block_id],
        [_STATE_MARKER],
        [b""],
        [_serialize_arrays(columns)],
    )


def _route_shingles(shingles: np.ndarray, buckets: int, stride: int) -> np.ndarray:
    """Return each shingle's hash bucket, rounded down to a multiple of ``stride``."""
    return (
        ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
            np.int64
        )
        // stride
        * stride
    )


def _build_requests(
    block_id: int, to: np.ndarray, shingles: np.ndarray, counts: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Build one request per distinct destination in the sorted array ``to``.

    Relays need full hashes, while buckets only need truncated ones.
    """
    if stride == 1:
        full_hashes = shingles
        shingles = np.empty(len(shingles), _SHORT_HASH_DTYPE)
        shingles["low"], shingles["high"] = full_hashes, full_hashes >> np.uint64(32)
    bounds = find_run_offsets(to)
    starts = bounds[:-1]
    block_ids = np.full(len(starts), block_id)
    return _build_messages(
        to[starts],
        block_ids,
        starts,
        to_binary_array(shingles, bounds),
        to_binary_array(counts, bounds),
    )


def _build_responses(
    senders: pa.Table,
    bounds: np.ndarray,
    shingle_indices: np.ndarray,
    tokens: np.ndarray,
) -> pa.Table:
    """Build responses with ``tokens`` for the sorted ``shingle_indices`` into the concatenated requests of ``senders``."""
    request_indices = np.searchsorted(bounds, shingle_indices, "right") - 1
    positions = (shingle_indices - bounds[request_indices]).astype(np.uint32)
    response_offsets = find_run_offsets(request_indices)
    recipients = senders.select(_SENDER_COLUMNS).take(
        request_indices[response_offsets[:-1]]
    )
    responses = recipients.append_column(
        "shingles", to_binary_array(tokens, response_offsets)
    )
    return responses.append_column(
        "details", to_binary_array(positions, response_offsets)
    )


def _unpack_responses(
    mail: pa.Table,
) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Return a block's or relay's saved state, the tokens it received, and their positions among its requested shingles."""
    is_state = mail["first"].to_numpy() == _STATE_MARKER
    state = _deserialize_arrays(mail["details"].filter(is_state)[0].as_py())
    responses = mail.filter(~is_state)
    tokens, bounds = flatten_column(responses["shingles"], np.int64)
    positions = flatten_column(responses["details"], np.uint32)[0] + np.repeat(
        responses["first"].to_numpy(), np.diff(bounds)
    )
    return state, tokens, positions


def _emit_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, stride: int
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        block_id = docs["row"][0].as_py()
        shingles, frequencies, postings = _build_inverted_index(docs["text"], width)
        digests = np.zeros((2, len(docs)), np.uint64)
        np.add.at(digests[0], postings, np.repeat(shingles, frequencies))
        np.add.at(digests[1], postings, np.repeat(mix64(shingles), frequencies))
        state = {
            name: docs[name] for name in ("row", "doc_id", "id_key", "text_key")
        } | {
            "n_shingles": np.bincount(postings, minlength=len(docs)),
            "digest": to_binary_array(digests.T.ravel(), 2 * np.arange(len(docs) + 1)),
            "frequencies": frequencies,
            "holders": postings,
        }
        yield _build_state_message(block_id, state)
        yield _build_requests(
            block_id,
            _route_shingles(shingles, buckets, stride),
            shingles,
            frequencies,
            stride,
        )


def _relay_requests(mail: pa.Table, hop: int, buckets: int, stride: int) -> pa.Table:
    bucket = mail["bucket"][0].as_py()
    if bucket < 0:
        return mail.drop_columns("lane")
    # Sort so that a retried task emits identical requests regardless of input row order.
    mail, relay_id = (
        mail.sort_by("block"),
        hop << _HOP_SHIFT | bucket + mail["lane"][0].as_py(),
    )
    (shingles, bounds), frequencies = (
        flatten_column(mail["shingles"], np.uint64),
        flatten_column(mail["details"], np.uint16)[0],
    )
    destinations = _route_shingles(shingles, buckets, stride)
    order = np.argsort(destinations, kind="stable")
    state_message = _build_state_message(
        relay_id,
        {name: mail[name].to_numpy() for name in _SENDER_COLUMNS}
        | {"bounds": bounds, "to": destinations},
    )
    return pa.Table.from_batches(
        [
            state_message,
            _build_requests(
                relay_id,
                destinations[order],
                shingles[order],
                frequencies[order],
                stride,
            ),
        ]
    )


def _answer_requests(mail: pa.Table, buckets: int) -> pa.Table:
    bucket = mail["bucket"][0].as_py()
    if bucket < 0:
        return mail
    short_hashes, bounds = flatten_column(mail["shingles"], _SHORT_HASH_DTYPE)
    _, shingle_ids = np.unique(
        short_hashes["high"].astype(np.int64) << 32 | short_hashes["low"],
        return_inverse=True,
    )
    frequencies = np.bincount(
        shingle_ids, flatten_column(mail["details"], np.uint16)[0]
    )
    is_shared = frequencies > 1
    # Quantize the log frequency in steps of 0.001 so that any frequency fits in the 16 bits above the serial number.
    log_frequencies = (np.log(frequencies[is_shared]) * 1000).astype(np.int64)
    tokens = np.zeros(len(frequencies), np.int64)
    tokens[is_shared] = (
        log_frequencies << _SERIAL_BITS
        | np.arange(len(log_frequencies)) * buckets + bucket
    )

    shared_indices = np.flatnonzero(is_shared[shingle_ids])
    return _build_responses(
        mail, bounds, shared_indices, tokens[shingle_ids[shared_indices]]
    )


def _relay_responses(mail: pa.Table, hop: int) -> pa.Table:
    if mail["block"][0].as_py() >> _HOP_SHIFT != hop:
        return mail
    state, tokens, positions = _unpack_responses(mail)
    bounds = state.pop("bounds").to_numpy()
    shingle_indices = np.argsort(state.pop("to").to_numpy(), kind="stable")[positions]
    order = np.argsort(shingle_indices)
    return _build_responses(
        pa.table(state), bounds, shingle_indices[order], tokens[order]
    )


def _assemble_shingle_sets(mail: pa.Table, min_shared_percent: int) -> pa.Table:
    state, tokens, positions = _unpack_responses(mail)
    frequencies = state.pop("frequencies").to_numpy()
    postings = state.pop("holders").to_numpy()
    token_order = np.argsort(tokens)
    tokens = tokens[token_order]
    positions = positions[token_order]
    doc_indices = postings[
        ranges(lengths_to_offsets(frequencies)[positions], frequencies[positions])
    ]
    n_shared = np.bincount(doc_indices, minlength=len(state["row"]))
    n_shared[100 * n_shared < min_shared_percent * state["n_shingles"].to_numpy()] = 0
    keep_mask = n_shared[doc_indices] > 0
    shared_tokens = np.repeat(tokens, frequencies[positions])[keep_mask][
        np.argsort(doc_indices[keep_mask], kind="stable")
    ]
    return pa.table(
        state
        | {
            "shared": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared), shared_tokens
            )
        }
    )


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int = 0
) -> DataFrame:
    """Return each input row's ``doc_id``, ``document_key_columns``, unique ``row`` id and shingle set.

    ``n_shingles`` is the size of the set and ``digest`` is its 128-bit hash. ``shared`` lists the tokens of the
    shingles that also occur in other rows, rarest first. Shingles unique to the row implicitly sort before them.
    ``shared`` is empty if it would cover less than ``min_shared_percent`` of the set.
    """
    texts_df = ensure_deterministic(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    n_bytes = total_text_bytes(texts_df)
    buckets = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / _BLOCK_BYTES)
    )
    numbered_df = texts_df.select(
        "*", *document_key_columns(), monotonically_increasing_id().alias("row")
    )
    strides = plan_shuffle_strides(buckets)

    def shuffle_and_apply(
        mail: DataFrame,
        to: str,
        handler: Callable,
        salt: Column | None = None,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        return group_by_bucket(mail, to, n_bytes, salt).applyInArrow(
            lambda table: handler(table), schema
        )

    messages_df = numbered_df.mapInArrow(
        partial(_emit_requests, width=width, buckets=buckets, stride=strides[0]),
        _MESSAGE_SCHEMA,
    )
    for hop, (prev_stride, stride) in enumerate(pairwise(strides), start=1):
        salt = pmod(xxhash64("block"), lit(prev_stride))
        messages_df = shuffle_and_apply(
            messages_df,
            "bucket",
            partial(_relay_requests, hop=hop, buckets=buckets, stride=stride),
            salt,
        )
    messages_df = shuffle_and_apply(
        messages_df, "bucket", partial(_answer_requests, buckets=buckets)
    )
    for hop in reversed(range(1, len(strides))):
        messages_df = shuffle_and_apply(
            messages_df, "block", partial(_relay_responses, hop=hop)
        )
    return shuffle_and_apply(
        messages_df,
        "block",
        partial(_assemble_shingle_sets, min_shared_percent=min_shared_percent),
        schema=_SETS_SCHEMA,
    )
