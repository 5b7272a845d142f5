"""Compile multiple regular expressions into one minimal byte-level DFA.

Each pattern must end in a character class with `+`, called its tail. The DFA searches for all
patterns at once, and each state records which patterns are in their tail. A pattern consumes its
tail greedily before it resumes searching, so its matches never overlap.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from tablevec.llm.texts import translate

# This byte never occurs in UTF-8 and matches no pattern, so it resets the DFA to its start state.
RESET = 0xFF

_MAX_PATTERNS = 64
_MAX_STATES = 50_000
_LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, whose next state is `transitions[state, byte_class[byte]]`.

    Bit `i` of `in_tail[state]` is set if the byte just read belongs to the tail of pattern `i`.
    """

    byte_class: bytes
    transitions: np.ndarray
    in_tail: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> Automaton:
        """Compile the patterns into a minimal DFA.

        Supports ASCII literals, character classes, groups, `|`, quantifiers and a leading `(?i)`.
        """
        if not 1 <= len(patterns) <= _MAX_PATTERNS:
            raise ValueError(f"an automaton takes 1 to {_MAX_PATTERNS} patterns")
        nfas = [_PositionAutomaton(pattern) for pattern in patterns]
        symbols = [symbol for nfa in nfas for symbol in nfa.symbols]
        matched = np.array(
            [[byte in symbol for symbol in symbols] for byte in range(256)]
        )
        _, alphabet, byte_class = np.unique(
            matched, axis=0, return_index=True, return_inverse=True
        )
        transitions, in_tail = _minimize_dfa(*_determinize(nfas, alphabet.tolist()))
        return cls(bytes(byte_class.tolist()), transitions, in_tail)

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the `in_tail` bitmask after each byte.

        The input is split into lanes that are scanned in lockstep, each speculatively from the
        start state. A lane whose actual entry state differs is rescanned until the two runs
        converge, which is usually immediate.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=RESET)
        classes = translate(padded, self.byte_class).reshape(-1, _LANE_BYTES).T.copy()
        flat_transitions = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.zeros((_LANE_BYTES + 1, classes.shape[1]), np.int32)
        for step in range(_LANE_BYTES):
            states[step + 1] = flat_transitions.take(
                states[step] * num_classes + classes[step]
            )
        while len(lanes := np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1):
            states[0, lanes] = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                next_states = self.transitions[
                    states[step, lanes], classes[step, lanes]
                ]
                changed = next_states != states[step + 1, lanes]
                states[step + 1, lanes] = next_states
                if not len(lanes := lanes[changed]):
                    break
        return self.in_tail.take(states[1:]).T.ravel()[: len(data)]


def prefix_width(pattern: str, group: int) -> int:
    """Return the number of bytes in `group` before the tail. Group 0 is the whole match."""
    items = syntax.parse(pattern)
    while group and items[-1][0] is syntax.SUBPATTERN:
        group_number, _, _, items = items[-1][1]
        group = 0 if group_number == group else group
    if group:
        raise ValueError(f"the reported group must end the pattern: {pattern}")
    width = 0
    while True:
        min_width, max_width = items[:-1].getwidth()
        if min_width != max_width:
            raise ValueError(
                f"the reported group needs a fixed width up to its tail: {pattern}"
            )
        width += min_width
        if items[-1][0] is not syntax.SUBPATTERN:
            return width
        items = items[-1][1][-1]


def make_start_finder(pattern: str) -> Callable[[memoryview, int, int], int]:
    """Return a function that maps (data, min_start, tail_start) to the match's start offset."""
    return _PositionAutomaton(pattern).match_start


class _PositionAutomaton:
    """The Glushkov position automaton (NFA) for one pattern. Position 0 is the initial state."""

    def __init__(self, pattern: str):
        items = syntax.parse(pattern)
        if not pattern.isascii() or not _ends_in_tail(items):
            raise ValueError(
                f"a pattern must be ASCII and end in a class with '+': {pattern}"
            )
        self.either_case = bool(items.state.flags & re.IGNORECASE)
        self.symbols: list[set[int]] = [set()]
        self.follow: dict[int, set[int]] = defaultdict(set)
        self._append(items, {0})
        # The tail's first byte has its own position; all subsequent bytes share the last position.
        self.last = len(self.symbols) - 1
        self.precede = [
            {
                predecessor
                for predecessor, successors in self.follow.items()
                if position in successors
            }
            for position in range(self.last)
        ]

    def step(self, positions: frozenset[int], byte: int) -> frozenset[int]:
        """Return the active positions after `byte`. In the tail, only the last one is active."""
        if self.last in positions and byte in self.symbols[self.last]:
            return positions
        successors = set().union(
            *(self.follow[position] for position in positions | {0})
        )
        reached = frozenset(
            position for position in successors if byte in self.symbols[position]
        )
        return frozenset([self.last]) if self.last - 1 in reached else reached

    def match_start(self, data: memoryview, min_start: int, tail_start: int) -> int:
        """Scan backwards from `tail_start` for the leftmost match start at or after `min_start`."""
        active, start, offset = {self.last - 1}, tail_start, tail_start
        while active and offset >= min_start:
            predecessors = set().union(*(self.precede[position] for position in active))
            start = offset if 0 in predecessors else start
            offset -= 1
            active = {
                position
                for position in predecessors
                if data[offset] in self.symbols[position]
            }
        return start

    def _append(self, items, ends: set[int]) -> set[int]:
        """Append the parsed `items` after the positions in `ends`; return the new end positions."""
        for operator, argument in items:
            if operator in (syntax.LITERAL, syntax.IN):
                members = argument if operator is syntax.IN else [(operator, argument)]
                for end in ends:
                    self.follow[end].add(len(self.symbols))
                ends = {len(self.symbols)}
                self.symbols.append(self._bytes_of(members))
            elif operator is syntax.SUBPATTERN and not any(argument[1:3]):
                ends = self._append(argument[-1], ends)
            elif operator is syntax.BRANCH:
                ends = set().union(
                    *[self._append(branch, ends) for branch in argument[1]]
                )
            elif operator is syntax.MAX_REPEAT:
                ends = self._append_repeat(*argument, ends)
            else:
                raise ValueError(f"patterns cannot use {operator}")
        return ends

    def _append_repeat(
        self, min_count: int, max_count: int, items, ends: set[int]
    ) -> set[int]:
        for _ in range(min_count):
            ends = self._append(items, ends)
        if max_count is not syntax.MAXREPEAT:
            for _ in range(max_count - min_count):
                ends = ends | self._append(items, ends)
            return ends
        first_new = len(self.symbols)
        loop_ends = self._append(items, ends)
        loop_starts = {
            position
            for end in ends
            for position in self.follow[end]
            if position >= first_new
        }
        for end in loop_ends:
            self.follow[end] |= loop_starts
        return ends | loop_ends

    def _bytes_of(self, members) -> set[int]:
        byte_set = set()
        for operator, argument in members:
            if operator not in (syntax.LITERAL, syntax.RANGE):
                raise ValueError(f"character classes cannot use {operator}")
            low, high = argument if operator is syntax.RANGE else (argument, argument)
            byte_set.update(range(low, high + 1))
        if max(byte_set) > 0x7F:
            raise ValueError("patterns can match only ASCII characters")
        return (
            byte_set | set(bytes(byte_set).swapcase()) if self.either_case else byte_set
        )


def _ends_in_tail(items) -> bool:
    if not len(items):
        return False
    operator, argument = items[-1]
    if operator is syntax.SUBPATTERN:
        return _ends_in_tail(argument[-1])
    is_plus = operator is syntax.MAX_REPEAT and argument[:2] == (1, syntax.MAXREPEAT)
    return is_plus and [item[0] for item in argument[2]] in (
        [syntax.IN],
        [syntax.LITERAL],
    )


def _determinize(
    nfas: list[_PositionAutomaton], alphabet: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build a DFA by subset construction. Each state holds the active positions of every NFA.

    `alphabet` contains one representative byte per byte class.
    """
    states = [tuple(frozenset() for _ in nfas)]
    state_ids = {states[0]: 0}
    transitions = []
    for state in states:
        for byte in alphabet:
            next_state = tuple(
                nfa.step(active, byte) for nfa, active in zip(nfas, state)
            )
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions.append(state_ids[next_state])
        if len(states) > _MAX_STATES:
            raise ValueError(f"the patterns need more than {_MAX_STATES} states")
    in_tail = [
        sum((nfas[index].last in active) << index for index, active in enumerate(state))
        for state in states
    ]
    mask_dtype = np.min_scalar_type(2 ** len(nfas) - 1)
    return np.reshape(transitions, (len(states), -1)), np.array(in_tail, mask_dtype)


def _minimize_dfa(
    transitions: np.ndarray, in_tail: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the DFA with Moore's algorithm, splitting blocks until their states are equivalent."""
    block = np.unique(in_tail, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([block, block[transitions]])
        _, first, refined = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if refined.max() == block.max():
            representatives = np.sort(first)
            new_ids = representatives.searchsorted(first[refined])
            return (
                new_ids[transitions[representatives]].astype(np.int32),
                in_tail[representatives],
            )
        block = refined
