"""A task-local frequency-vector trie, which indexes words by their letter count in each letter group.

A single edit removes at most one letter from one group and adds at most one to another. A search for a word's
neighbours therefore follows the word's own counts and may deviate twice: once to a child with a count one lower (a
decrement) and once to a child with a count one higher (an increment). Of two words with different counts, one has the
higher count at the first level where they differ. Only that word needs to find the other, so the decrement always
comes first.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from fairweather.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    ranges,
    find_run_offsets,
)

# A letter's group is its code point modulo GROUPS. Counts are capped at MOST_LETTERS, which loses no neighbours.
GROUPS, MOST_LETTERS = 16, 7
# Offsets from the word's own count for a search's first and second deviation.
COUNT_OFFSETS = (-1, 1)
# Batch size: limits the number of searches, pairs or letters processed in one step.
_AT_ONCE = 1 << 16


def count_letter_groups(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count letters per group (row) and word (column), given the words' concatenated code points and ``lengths``."""
    flat_indices = (code_points % GROUPS).astype(np.int64) * len(
        lengths
    ) + lengths_to_row_ids(lengths)
    counts = np.bincount(flat_indices, minlength=GROUPS * len(lengths))
    return np.minimum(counts, MOST_LETTERS).astype(np.int8).reshape(GROUPS, -1)


class CountTrie:
    """A forest with one trie per id in ``roots``, numbered from 0. Only ``indexed_words`` are inserted."""

    def __init__(
        self, roots: np.ndarray, counts: np.ndarray, indexed_words: np.ndarray
    ) -> None:
        self._roots, self._counts = roots, counts
        self._residents = indexed_words[
            np.lexsort([*counts[::-1, indexed_words], roots[indexed_words]])
        ]
        self._children = []
        nodes = roots[self._residents]
        n_nodes = roots.max() + 1
        for level_counts in counts[:, self._residents]:
            bounds = find_run_offsets(nodes, level_counts)
            # The last column is an empty sentinel: lookups for both -1 and MOST_LETTERS + 1 index into it.
            children = np.full((n_nodes, MOST_LETTERS + 2), -1, np.int32)
            children[nodes, level_counts] = child_nodes = lengths_to_row_ids(
                np.diff(bounds)
            )
            self._children.append(children)
            nodes, n_nodes = child_nodes, len(bounds) - 1
        self._leaf_bounds = bounds

    def _reached_leaves(
        self, words: np.ndarray, n_deviations: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Search depth-first in bounded batches. Yields arrays with three rows: word, deviations used and leaf."""
        stack = [
            (0, np.stack([words, n_deviations, self._roots[words]]).astype(np.int32))
        ]
        while stack:
            level, frontier = stack.pop()
            if frontier.shape[1] > _AT_ONCE:
                stack += [(level, half) for half in np.array_split(frontier, 2, axis=1)]
            elif level == GROUPS:
                yield frontier
            else:
                words, n_deviations, nodes = frontier
                children = self._children[level]
                level_counts = self._counts[level].take(words)
                can_deviate = np.flatnonzero(n_deviations < len(COUNT_OFFSETS))
                alt_children = children[
                    nodes[can_deviate],
                    level_counts[can_deviate]
                    + np.take(COUNT_OFFSETS, n_deviations[can_deviate]),
                ]
                next_frontier = np.hstack(
                    [
                        [words, n_deviations, children[nodes, level_counts]],
                        [
                            words[can_deviate],
                            n_deviations[can_deviate] + 1,
                            alt_children,
                        ],
                    ]
                )
                stack.append(
                    (level + 1, next_frontier.compress(next_frontier[2] >= 0, axis=1))
                )

    def candidates(
        self, words: np.ndarray, n_deviations: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Generate candidate pairs for ``words``, starting at their roots with ``n_deviations`` already used.

        Yields bounded batches of: query word, indexed word in a leaf it reaches, and whether that is its own leaf.
        """
        for query_words, deviations_used, leaves in self._reached_leaves(
            words, n_deviations
        ):
            leaf_starts = self._leaf_bounds[leaves]
            leaf_sizes = self._leaf_bounds[leaves + 1] - leaf_starts
            for start, stop in pairwise(
                find_run_offsets(lengths_to_offsets(leaf_sizes)[:-1] // _AT_ONCE)
            ):
                search_ids = start + lengths_to_row_ids(leaf_sizes[start:stop])
                yield query_words[search_ids], self._residents[
                    ranges(leaf_starts[start:stop], leaf_sizes[start:stop])
                ], deviations_used[search_ids] == 0


def common_run_lengths(
    code_points: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching letters from each pair of start positions, moving by ``step``, up to ``max_lengths``."""
    run_lengths = np.zeros(len(left_starts), np.int64)
    pending = np.flatnonzero(max_lengths > 0)
    width = 1
    while len(pending):
        # Compare more letters per iteration as fewer pairs remain, so very long words need few iterations.
        width = max(1, min(2 * width, _AT_ONCE // len(pending)))
        offsets = step * (run_lengths[pending] + np.arange(width)[:, None])
        is_equal = code_points.take(
            left_starts[pending] + offsets, mode="clip"
        ) == code_points.take(right_starts[pending] + offsets, mode="clip")
        n_matched = np.logical_and.accumulate(is_equal).sum(axis=0)
        run_lengths[pending] += n_matched
        pending = pending[
            (n_matched == width) & (run_lengths[pending] < max_lengths[pending])
        ]
    return np.minimum(run_lengths, max_lengths)
