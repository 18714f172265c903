"""Multikey quicksort (Bentley and Sedgewick, 1997) for the strings of one bucket.

Each group of strings is three-way partitioned on a pivot's next eight bytes. Only the equal partition advances to
the following eight, so a common prefix is never compared twice. All unsorted groups are partitioned in the same pass.
"""

import numpy as np

from fairweather.llm.ragged import lengths_to_offsets

_WORD_BYTES = 8
_PREFIX_MASKS = np.array(
    [(2**64 - 1) ^ (2**64 - 1 >> 8 * n) for n in range(_WORD_BYTES + 1)], np.uint64
)


def rank_strings(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> np.ndarray:
    """Return each string's rank: the number that sort strictly before it, by group and then bytes. Ties share a rank.

    ``words`` is a big-endian ``sliding_uint64_view`` of the text. ``groups`` are small non-negative integers, and
    all strings in a group must have the same length.
    """
    ranks = np.empty(len(starts), np.int64)
    # A group's pivot is its last member, so one initial shuffle randomizes every pivot.
    string_ids = np.random.default_rng(0).permutation(len(starts))
    positions = starts[string_ids]
    stops = (starts + lengths)[string_ids]
    group_ids = groups[string_ids]
    group_sizes = np.bincount(group_ids)
    base_ranks = lengths_to_offsets(group_sizes)[:-1]
    while True:
        needs_split = group_sizes > 1
        is_active = needs_split.take(group_ids) & (positions < stops)
        if not is_active.all():
            done = np.flatnonzero(~is_active)
            active = np.flatnonzero(is_active)
            ranks[string_ids.take(done)] = base_ranks.take(group_ids.take(done))
            string_ids = string_ids.take(active)
            positions = positions.take(active)
            stops = stops.take(active)
            group_ids = group_ids.take(active)
        if not len(string_ids):
            return ranks
        group_ids = (np.cumsum(needs_split) - 1).take(group_ids)
        base_ranks = base_ranks[needs_split]

        keys = words[positions] & _PREFIX_MASKS.take(stops - positions, mode="clip")
        group_pivots = np.zeros(len(base_ranks), np.uint64)
        group_pivots[group_ids] = keys
        pivots = group_pivots.take(group_ids)
        positions += _WORD_BYTES * (keys == pivots)
        group_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        group_sizes = np.bincount(group_ids, minlength=3 * len(base_ranks))
        group_offsets = lengths_to_offsets(group_sizes)[:-1]
        base_ranks = np.repeat(base_ranks - group_offsets[::3], 3) + group_offsets
