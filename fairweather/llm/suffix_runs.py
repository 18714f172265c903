"""Task-level extraction, routing and duplicate detection for runs of consecutive suffixes.

Only the first ``length`` bytes of a suffix, its window, determine whether it is a duplicate. Its token is the window's
minimizer: the substring of a quarter of that length with the lowest hash. ``lead`` is the token's offset in the
window. Both depend only on the window's bytes. Suffixes are sorted by

    token, lead, window, id_key, text_key, start

so equal windows are adjacent, earliest first. Consecutive suffixes usually share a token and are shuffled as one
run that stores their shared bytes once: about 3.6 bytes per suffix instead of 100 for a 100-byte window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairweather.llm.hashing import GOLDEN_RATIO_64
from fairweather.llm.multikey import rank_strings
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_column,
    gather_ranges,
    lengths_to_row_ids,
    ranges,
    find_run_offsets,
    sliding_uint64_view,
)

# A run is ``count`` consecutive suffixes of one document from byte ``start``. ``lead`` refers to the first suffix.
RUN_DTYPE = np.dtype(
    [
        ("id_key", "<i8"),
        ("text_key", "<u4"),
        ("start", "<u4"),
        ("count", "<u2"),
        ("lead", "<u2"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("id_key", "<i8"), ("text_key", "<u4"), ("start", "<u4"), ("stop", "<u4")]
)
# Chunk sizes that bound a task's working set, regardless of text length or group size.
_SCAN_BYTES = 1 << 16
_RUN_BYTES = 12 << 20
_SUFFIXES_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Runs:
    """``RUN_DTYPE`` records, with ``at`` holding each run's byte offset into ``data``."""

    records: np.ndarray
    at: np.ndarray
    data: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Runs":
        """Return the runs at ``indices``."""
        return Runs(self.records[indices], self.at[indices], self.data)

    def part(
        self, indices: np.ndarray, skip: np.ndarray, count: np.ndarray | int
    ) -> "Runs":
        """Slice each run at ``indices`` to the ``count`` suffixes that follow the first ``skip``."""
        records = self.records.take(indices)
        records["start"] += skip.astype(np.uint32)
        records["lead"] -= skip.astype(np.uint16)
        records["count"] = count
        return Runs(records, self.at[indices] + skip, self.data)


def _rank_by_corpus_position(records: np.ndarray) -> np.ndarray:
    """Dense-rank runs by their token's position in the corpus. Runs from duplicate rows share a rank."""
    secondary_key = (
        records["text_key"].astype(np.uint64) << np.uint64(32)
        | records["start"] + records["lead"]
    )
    order = np.lexsort((secondary_key, records["id_key"]))
    ranks = np.empty(len(records), np.int64)
    ranks[order] = lengths_to_row_ids(
        np.diff(find_run_offsets(secondary_key[order], records["id_key"][order]))
    )
    return ranks


def _min_per_class(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, classes, values)
    return minimums[classes]


def _non_singleton_indices(classes: np.ndarray) -> np.ndarray:
    """Return the indices of elements whose class has at least two members."""
    return np.flatnonzero(np.bincount(classes)[classes] > 1)


def _to_dense_labels(labels: np.ndarray) -> np.ndarray:
    return np.unique(labels, return_inverse=True)[1]


@dataclass(frozen=True)
class SuffixOrder:
    """The sort order for suffixes with a window of ``length`` bytes."""

    length: int

    @property
    def token(self) -> int:
        """The token (minimizer) length in bytes."""
        return max(1, self.length // 4)

    @property
    def key(self) -> np.dtype:
        """The dtype of a suffix's sort key, laid out so that bytewise comparison gives the sort order."""
        position_fields = [("id_key", ">u8"), ("text_key", ">u4"), ("start", ">u4")]
        return np.dtype(
            [
                ("token", f"S{self.token}"),
                ("lead", ">u2"),
                ("window", f"S{self.length}"),
                *position_fields,
            ]
        )

    def sizes(self, records: np.ndarray) -> np.ndarray:
        """Return the number of bytes covered by each run."""
        return records["count"].astype(np.int64) + (self.length - 1)

    def bytes_of(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the runs and their offsets."""
        sizes = self.sizes(runs.records)
        return gather_ranges(runs.data, runs.at, sizes), lengths_to_offsets(sizes)

    def _token_places(self, data: np.ndarray) -> np.ndarray:
        """Return the token position for each window of ``data``: the lowest hash, or the leftmost one on a tie."""
        prefixes = sliding_uint64_view(data, "<u8")[
            : len(data) - self.token + 1
        ] << np.uint64(8 * max(0, 8 - self.token))
        minimums = prefixes * GOLDEN_RATIO_64 & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(prefixes), dtype=np.uint64
        )
        covered = 1
        n_candidates = self.length - self.token + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimums = np.minimum(minimums[:-step], minimums[step:])
            covered = covered + step
        return minimums.astype(np.uint32)

    def cut(self, docs: pa.RecordBatch) -> Iterator[Runs]:
        """Yield runs of all suffixes whose window fits in their document's ``text``, in chunks of bounded size."""
        data, doc_offsets = flatten_column(docs["text"])
        id_keys = docs["id_key"].to_numpy()
        text_keys = docs["text_key"].to_numpy()
        doc_breaks = np.union1d(doc_offsets, doc_offsets - self.length + 1)
        pending, pending_bytes = [], 0
        scan_starts = range(0, len(data) - self.length + 1, _SCAN_BYTES)
        for scan_start in scan_starts:
            token_positions = self._token_places(
                data[scan_start : scan_start + _SCAN_BYTES + self.length - 1]
            )
            local_doc_breaks = (
                doc_breaks[
                    slice(
                        *np.searchsorted(
                            doc_breaks, [scan_start, scan_start + len(token_positions)]
                        )
                    )
                ]
                - scan_start
            )
            breaks = np.concatenate(
                [find_run_offsets(token_positions), local_doc_breaks]
            )
            breaks.sort()
            starts, counts = breaks[:-1], np.diff(breaks)
            doc_indices = np.searchsorted(doc_offsets, scan_start + starts, "right") - 1
            is_valid = (counts > 0) & (
                scan_start + starts + self.length
                <= doc_offsets.take(doc_indices + 1, mode="clip")
            )
            starts = starts[is_valid]
            doc_indices = doc_indices[is_valid]
            records = np.empty(len(starts), RUN_DTYPE)
            records["id_key"], records["text_key"] = (
                id_keys[doc_indices],
                text_keys[doc_indices],
            )
            records["start"], records["count"] = (
                scan_start + starts - doc_offsets[doc_indices],
                counts[is_valid],
            )
            records["lead"] = token_positions[starts] - starts
            pending.append((records, scan_start + starts))
            pending_bytes += self.sizes(records).sum()
            if pending_bytes > (_RUN_BYTES if scan_start < scan_starts[-1] else 0):
                yield Runs(*map(np.concatenate, zip(*pending, strict=True)), data)
                pending, pending_bytes = [], 0

    def _strings(self, data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[
            starts
        ]

    def keys(self, runs: Runs) -> np.ndarray:
        """Encode the sort ``key`` of each run's first suffix as a byte string."""
        keys = np.empty(len(runs.at), self.key)
        keys["token"] = self._strings(
            runs.data, runs.at + runs.records["lead"], self.token
        )
        keys["window"] = self._strings(runs.data, runs.at, self.length)
        keys["id_key"] = runs.records["id_key"].astype(np.uint64) ^ np.uint64(1 << 63)
        for name in ("lead", "text_key", "start"):
            keys[name] = runs.records[name]
        return keys.view(f"S{self.key.itemsize}")

    def from_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode sort keys into single-suffix records and their concatenated bytes. This is the inverse of ``keys``."""
        keys, records = keys.view(self.key), np.ones(len(keys), RUN_DTYPE)
        records["id_key"] = (keys["id_key"] ^ np.uint64(1 << 63)).astype(np.int64)
        for name in ("lead", "text_key", "start"):
            records[name] = keys[name]
        return records, np.frombuffer(keys["window"].tobytes(), np.uint8)

    def route(
        self, runs: Runs, splitters: np.ndarray, splitter_tokens: np.ndarray
    ) -> tuple[Runs, np.ndarray]:
        """Return the runs sorted by bucket, and their buckets. A suffix's bucket is the number of smaller splitters.

        The token determines the bucket unless a splitter shares it, in which case the run is split at bucket boundaries.
        """
        tokens = self._strings(runs.data, runs.at + runs.records["lead"], self.token)
        min_bucket, max_bucket = (
            np.searchsorted(splitter_tokens, tokens, side) for side in ("left", "right")
        )
        is_unambiguous = min_bucket == max_bucket
        routed = [
            (
                runs.records[is_unambiguous],
                runs.at[is_unambiguous],
                min_bucket[is_unambiguous],
            )
        ]
        ambiguous = np.flatnonzero(~is_unambiguous)
        counts = runs.records["count"][ambiguous]
        for start, stop in pairwise(
            find_run_offsets(
                lengths_to_offsets(counts)[:-1] * self.length // _RUN_BYTES
            )
        ):
            run_ids = np.repeat(ambiguous[start:stop], counts[start:stop])
            skip = ranges(0, counts[start:stop])
            buckets = np.searchsorted(splitters, self.keys(runs.part(run_ids, skip, 1)))
            offsets = find_run_offsets(run_ids, buckets)
            parts = runs.part(
                run_ids[offsets[:-1]], skip[offsets[:-1]], np.diff(offsets)
            )
            routed.append((parts.records, parts.at, buckets[offsets[:-1]]))
        records, run_starts, buckets = map(np.concatenate, zip(*routed, strict=True))
        order = np.argsort(buckets, kind="stable")
        return Runs(records.take(order), run_starts[order], runs.data), buckets[order]

    def _spans(self, records: np.ndarray) -> np.ndarray:
        """Return the byte spans covered by the given runs, merging consecutive runs into one span."""
        suffix_offsets = lengths_to_offsets(records["count"])[:-1]
        offsets = find_run_offsets(
            records["id_key"], records["text_key"], records["start"] - suffix_offsets
        )
        first = records.take(offsets[:-1])
        last = records.take(offsets[1:] - 1)
        spans = np.empty(len(first), SPAN_DTYPE)
        for name in ("id_key", "text_key", "start"):
            spans[name] = first[name]
        spans["stop"] = last["start"] + self.sizes(last)
        return spans

    def _settle(
        self, records: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate classes of identical runs, returning the index of each one's earliest run and the later records."""
        candidates = _non_singleton_indices(classes)
        ranks = _rank_by_corpus_position(records.take(candidates))
        sort_keys = ranks * len(records) + candidates
        min_keys = _min_per_class(classes[candidates], sort_keys)
        representatives = np.delete(
            np.arange(len(records)), candidates[sort_keys > min_keys]
        )
        return representatives, records.take(
            candidates[ranks > min_keys // len(records)]
        )

    def combine(self, runs: Runs) -> tuple[Runs, np.ndarray]:
        """Combine map-side before the shuffle: keep the earliest of identical runs and convert the rest to spans."""
        classes = pc.dictionary_encode(
            to_binary_array(*self.bytes_of(runs))
        ).indices.to_numpy()
        representatives, duplicates = self._settle(runs.records, classes)
        return runs.take(representatives), self._spans(duplicates)

    def repeats(self, records: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Sort a bucket and return the spans of windows that duplicate an earlier window.

        Sorting proceeds by token, then by whole run, then by individual suffix. Each stage passes on only the
        runs that it could not identify as unique or duplicate.
        """
        words = sliding_uint64_view(data, ">u8")
        runs = Runs(records, lengths_to_offsets(self.sizes(records))[:-1], data)
        token_ids = rank_strings(
            words,
            runs.at + records["lead"],
            self.token,
            np.zeros(len(records), np.int64),
        )
        candidates = _non_singleton_indices(token_ids)
        runs = runs.take(candidates)
        token_ids = token_ids[candidates]

        groups = _to_dense_labels(token_ids << 16 | runs.records["count"])
        representatives, duplicates = self._settle(
            runs.records, rank_strings(words, runs.at, self.sizes(runs.records), groups)
        )
        candidates = representatives[_non_singleton_indices(token_ids[representatives])]
        runs = runs.take(candidates)
        token_ids = _to_dense_labels(token_ids[candidates])

        # Suffixes with different leads are never equal, so they can be sorted in batches of a few leads.
        ranks = _rank_by_corpus_position(runs.records)
        max_lead = runs.records["lead"].astype(np.int64)
        min_lead = max_lead - runs.records["count"] + 1
        n_leads = self.length - self.token + 1
        step = int(
            np.clip(
                n_leads * _SUFFIXES_AT_ONCE // max(1, (max_lead - min_lead + 1).sum()),
                1,
                n_leads,
            )
        )
        spans = [self._spans(duplicates)]
        for batch_start in range(0, n_leads, step):
            first_lead = np.minimum(max_lead, batch_start + step - 1)
            counts = np.maximum(first_lead - np.maximum(min_lead, batch_start) + 1, 0)
            run_ids = lengths_to_row_ids(counts)
            skip = ranges(max_lead - first_lead, counts)
            classes = rank_strings(
                words,
                runs.at[run_ids] + skip,
                self.length,
                token_ids[run_ids] * step + max_lead[run_ids] - skip - batch_start,
            )
            is_duplicate = ranks[run_ids] > _min_per_class(classes, ranks[run_ids])
            spans.append(
                self._spans(
                    runs.part(run_ids[is_duplicate], skip[is_duplicate], 1).records
                )
            )
        return np.concatenate(spans)
