"""Compile byte-level regular expressions into one minimal, array-backed deterministic finite automaton (DFA)."""

import re
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from operator import or_
from re import _compiler as compiler
from re import _parser as syntax
from typing import Self

import numpy as np

# Delimits texts that are scanned together. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_PATTERNS = 64

_LANE_BYTES = 1024


class Automaton:
    """Multi-pattern DFA with start state 0.

    ``transitions`` maps (state, byte class) to the next state. ``accepts`` is a per-state bitmask of matched patterns.
    """

    def __init__(
        self, byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
    ):
        self.byte_classes = byte_classes
        self.transitions = transitions
        self.accepts = accepts
        self._rows = transitions.tolist()
        self._dead = self._rows[0][byte_classes[ord(SEPARATOR)]]

    @classmethod
    def compile(
        cls, patterns: Sequence[str], backwards: bool = False, anywhere: bool = False
    ) -> Self:
        """Compile patterns into a DFA. ``backwards`` reverses them, and ``anywhere`` allows unanchored matches.

        Supports character classes, groups, alternation, greedy quantifiers and flags. Other syntax raises ``ValueError``.
        """
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(
                f"One automaton tells at most {MAX_PATTERNS} patterns apart"
            )
        nfa = _Nfa(patterns, backwards)
        class_masks, byte_classes = np.unique(
            np.array(nfa.readers, object), return_inverse=True
        )
        transitions, accepts = _minimise(
            *_determinise(nfa, class_masks.tolist(), anywhere)
        )
        return cls(bytes(byte_classes.tolist()), transitions, accepts)

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the exclusive end offsets of all matches anchored at ``start``, in ascending order."""
        state = 0
        ends = [start] if self.accepts[0] else []
        for pos in range(start, len(data)):
            state = self._rows[state][self.byte_classes[data[pos]]]
            if state == self._dead:
                break
            if self.accepts[state]:
                ends.append(pos + 1)
        return ends

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last byte of each match and the bitmask of patterns matched there.

        The input is split into lanes that are scanned in one vectorized pass from the start state. Each lane
        is then rescanned from its actual initial state until it converges with the speculative states.
        """
        classes = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(
            self.byte_classes
        )
        steps = np.frombuffer(classes, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        visited = np.empty(steps.shape, np.int32)
        lane_states = np.zeros(steps.shape[1], np.int32)
        for step, step_classes in enumerate(steps):
            lane_states = visited[step] = self.transitions.take(
                lane_states * self.transitions.shape[1] + step_classes
            )
        states = visited.T.ravel()

        states_view = memoryview(states)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for pos in range(lane_start, lane_start + _LANE_BYTES):
                state = self._rows[states_view[pos - 1]][classes[pos]]
                if state == states_view[pos]:
                    break
                states_view[pos] = state
        positions = np.flatnonzero((self.accepts != 0).take(states[: len(data)]))
        return positions, self.accepts[states[positions]]


class _Nfa:
    """NFA without epsilon transitions. Node sets are bitmasks, and node i is the accepting node for pattern i."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.backwards = backwards
        self.finals = (1 << len(patterns)) - 1
        self.successors = [0] * len(patterns)
        self.readers = [0] * 256
        self.starts = 0
        for pattern_id, pattern in enumerate(patterns):
            items = syntax.parse(pattern.encode())
            self.starts |= self._sequence(items, items.state.flags, 1 << pattern_id)

    def _sequence(self, items: syntax.SubPattern, flags: int, next_nodes: int) -> int:
        """Add nodes that match ``items`` and transition to ``next_nodes``, and return the entry nodes."""
        for item in items if self.backwards else reversed(items):
            next_nodes = self._item(item, flags, next_nodes)
        return next_nodes

    def _item(self, item: tuple, flags: int, next_nodes: int) -> int:
        match item:
            case (syntax.LITERAL | syntax.NOT_LITERAL | syntax.IN | syntax.ANY, _):
                node = self._node(next_nodes)
                byte_pattern = compiler.compile(
                    syntax.SubPattern(syntax.State(), [item]), flags & (re.I | re.S)
                )
                for byte in b"".join(
                    byte_pattern.findall(bytes(range(ord(SEPARATOR))))
                ):
                    self.readers[byte] |= node
                return node
            case (syntax.SUBPATTERN, (_, flags_on, flags_off, items)):
                return self._sequence(
                    items, (flags | flags_on) & ~flags_off, next_nodes
                )
            case (syntax.BRANCH, (_, branches)):
                return _union(
                    self._sequence(items, flags, next_nodes) for items in branches
                )
            case (syntax.MAX_REPEAT, (min_repeats, max_repeats, items)):
                entry = (
                    self._loop(items, flags, next_nodes)
                    if max_repeats == syntax.MAXREPEAT
                    else next_nodes
                )
                for _ in range(
                    0 if max_repeats == syntax.MAXREPEAT else max_repeats - min_repeats
                ):
                    entry = self._sequence(items, flags, entry) | next_nodes
                for _ in range(min_repeats):
                    entry = self._sequence(items, flags, entry)
                return entry
        raise ValueError(f"An automaton cannot express {item[0]}")

    def _loop(self, items: syntax.SubPattern, flags: int, next_nodes: int) -> int:
        # The loop entry is unknown until the body is built, so use a placeholder node and backpatch it.
        placeholder = self._node(0)
        entry = self._sequence(items, flags, placeholder) & ~placeholder | next_nodes
        self.successors = [
            nodes & ~placeholder | entry if nodes & placeholder else nodes
            for nodes in self.successors
        ]
        return entry

    def _node(self, successors: int) -> int:
        self.successors.append(successors)
        return 1 << len(self.successors) - 1


def iter_set_bits(bits: int) -> Iterator[int]:
    """Yield the positions of the set bits, least significant first."""
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _union(masks: Iterator[int]) -> int:
    return reduce(or_, masks, 0)


def _determinise(
    nfa: _Nfa, class_masks: list[int], anywhere: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction, with one state per reachable set of NFA nodes."""
    subsets = [nfa.starts]
    state_ids = {nfa.starts: 0}
    transitions = []

    @cache
    def get_next_state(matched_nodes: int) -> int:
        nodes = _union(
            nfa.successors[node] for node in iter_set_bits(matched_nodes)
        ) | (nfa.starts if anywhere else 0)
        if nodes not in state_ids:
            state_ids[nodes] = len(subsets)
            subsets.append(nodes)
        return state_ids[nodes]

    for active_nodes in subsets:
        transitions.append(
            [get_next_state(active_nodes & class_mask) for class_mask in class_masks]
        )
    return np.array(transitions), np.array(
        [nodes & nfa.finals for nodes in subsets], np.uint64
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the DFA with Moore's algorithm: partition states by accepted patterns, then refine by successors."""
    groups = _factorize_rows(accepts[:, None])
    while (
        refined_groups := _factorize_rows(
            np.column_stack([groups, groups[transitions]])
        )
    ).max() > groups.max():
        groups = refined_groups
    _, representatives = np.unique(groups, return_index=True)
    return groups[transitions[representatives]], accepts[representatives]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign each distinct row a zero-based ID in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )
