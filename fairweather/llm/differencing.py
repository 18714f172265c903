"""Karmarkar-Karp multiway differencing, which splits one task's items into parts of near-equal size."""

import heapq
from bisect import insort
from collections.abc import Sequence

import numpy as np

# A subset is packed into one integer so that subsets sort by load: the load in the high bits, and the index of a
# representative item in the low bits.
_ITEM_BITS = 32
_ITEM_MASK = (1 << _ITEM_BITS) - 1


def partition_by_differencing(
    sizes: Sequence[int], n_parts: int, initial_loads: Sequence[int] = ()
) -> np.ndarray:
    """Assign each item to a part, numbered from 0 to ``n_parts - 1``.

    Each item starts as its own partial partition. The two with the largest spread between their heaviest and
    lightest subset are merged, pairing the heaviest subsets of one with the lightest of the other, until only one
    remains. Ties go to the earlier item. ``initial_loads`` optionally sets the starting load of each part.
    """
    n_items = len(sizes)
    subsets = [
        int(size) << _ITEM_BITS | item
        for item, size in enumerate([*sizes, *initial_loads])
    ]
    parents = list(range(len(subsets)))

    def make_heap_entry(
        tiebreaker: int, partial: list[int]
    ) -> tuple[int, int, list[int]]:
        min_load = partial[0] >> _ITEM_BITS if len(partial) == n_parts else 0
        return min_load - (partial[-1] >> _ITEM_BITS), tiebreaker, partial

    # A partial partition stores only its non-empty subsets, in ascending order of load.
    heap = [make_heap_entry(item, [subsets[item]]) for item in range(n_items)]
    if len(initial_loads):
        heap.append(make_heap_entry(n_items, sorted(subsets[n_items:])))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, larger = heapq.heappop(heap)
        smaller = heap[0][2]
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        # The heaviest subsets of each side pair with the other's empty ones, so only the lightest need merging.
        n_merges = max(0, len(larger) + len(smaller) - n_parts)
        for i, other in enumerate(reversed(larger[:n_merges])):
            parents[other & _ITEM_MASK] = smaller[i] & _ITEM_MASK
            smaller[i] += other & ~_ITEM_MASK
        del larger[:n_merges]
        for subset in smaller:
            insort(larger, subset)
        heapq.heapreplace(heap, make_heap_entry(tiebreaker, larger))

    roots = np.array(parents, np.int64)
    while not np.array_equal(roots, ancestors := roots[roots]):
        roots = ancestors
    part_roots = roots[n_items:] if len(initial_loads) else np.unique(roots)
    root_to_part = np.zeros(len(roots), np.int32)
    root_to_part[part_roots] = np.arange(len(part_roots))
    return root_to_part[roots[:n_items]]
