"""A generalised suffix automaton (Blumer et al., 1985), which recognises every substring of a set of sequences.

A state represents the substrings that share the same end positions: its ``longest`` substring, and each suffix of
it that is longer than the longest substring of its suffix link (``links``). There are at most two states and three
edges per input symbol.
"""

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from fairweather.llm.ragged import lengths_to_row_ids, ranges

_SYMBOL_BITS = 32
# Streams are split into lanes of this many symbols, and all lanes advance together in one vectorised step.
_LANE = 256


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays. State 0 is the initial state.

    ``edges`` holds sorted keys with the source state in the high bits and the symbol in the low bits. ``targets``
    holds the target state of each edge.
    """

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> "SuffixAutomaton":
        """Build the automaton from sequences of non-negative symbols, in time linear in their total length."""
        transitions: list[dict[int, int]] = [{}]
        links, longest = [-1], [0]

        def add_state(
            predecessor: int, link: int, state_transitions: dict[int, int]
        ) -> int:
            transitions.append(state_transitions)
            links.append(link)
            longest.append(longest[predecessor] + 1)
            return len(transitions) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the target of ``state`` on ``symbol``, cloning it if it also represents longer substrings."""
            target = transitions[state][symbol]
            if longest[target] == longest[state] + 1:
                return target
            links[target] = clone = add_state(
                state, links[target], dict(transitions[target])
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
            return clone

        for sequence in sequences:
            last = 0
            for symbol in sequence:
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state(last, 0, {})
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)

        edges = lengths_to_row_ids(
            np.fromiter(map(len, transitions), int)
        ) << _SYMBOL_BITS | np.fromiter(chain.from_iterable(transitions), int)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        return cls(
            edges[order],
            targets[order],
            np.array(links, np.int32),
            np.array(longest, np.int32),
        )

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> None:
        """Extend each match by its symbol in place, following suffix links until a transition exists."""
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states[pending] << _SYMBOL_BITS | symbols[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            matched = pending[has_edge]
            pending = pending[~has_edge]
            states[matched] = self.targets[edge_indices[has_edge]]
            lengths[matched] += 1
            states[pending] = self.links[states[pending]]
            lengths[pending] = self.longest[states[pending]]

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position of each ``symbols[start:stop]``.

        These streams must contain only symbols known to the automaton. Positions outside them get length 0. Each
        lane looks back ``reach`` symbols, so a longer match may be truncated, but never to less than ``reach``.
        """
        n_lanes = -((starts - stops) // _LANE)
        stream_ids = lengths_to_row_ids(n_lanes)
        lane_starts = starts[stream_ids] + ranges(0, n_lanes) * _LANE
        lane_stops = np.minimum(lane_starts + _LANE, stops[stream_ids])
        positions = np.maximum(lane_starts - reach, starts[stream_ids])
        state, length = np.zeros((2, len(positions)), np.int64)
        states, lengths = np.zeros((2, len(symbols)), np.int32)
        while len(positions):
            self._advance(state, length, symbols[positions])
            in_lane = positions >= lane_starts
            states[positions[in_lane]], lengths[positions[in_lane]] = (
                state[in_lane],
                length[in_lane],
            )
            active = np.flatnonzero(positions + 1 < lane_stops)
            positions, lane_starts, lane_stops, state, length = (
                array[active]
                for array in (positions + 1, lane_starts, lane_stops, state, length)
            )
        return states, lengths

    def shortened(self, states: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the state of each match's suffix of ``lengths`` symbols. Matches must be at least that long."""
        states, lengths = states.copy(), np.broadcast_to(lengths, states.shape)
        too_long = np.arange(len(states))
        while len(
            too_long := too_long[
                self.longest[self.links[states[too_long]]] >= lengths[too_long]
            ]
        ):
            states[too_long] = self.links[states[too_long]]
        return states
