"""Compile regular expressions into a single minimal DFA over bytes.

Patterns are parsed with Python's ``re`` parser. They may use ASCII literals and classes, groups,
alternation, greedy quantifiers and the ``i`` flag. A negated class or a dot matches each byte of a
non-ASCII character. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _constants as syntax
from re import _parser as parser

import numpy as np

# This byte never occurs in valid UTF-8. No pattern matches it, so it can delimit texts.
SEPARATOR = 0xFF

MAX_STATES = 50_000

_TEXT_BYTES = frozenset(range(SEPARATOR))
_LANE_BYTES = 256

# Below this lane count, a sequential scan is faster than a vectorised one.
_MIN_LANES = 64

_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA with tables ``transitions[state, byte]`` and ``accepts[state, pattern]``; starts at 0."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes for a vectorised scan, each speculatively beginning in the
        start state. If the previous lane ends in a different state, the lane is rescanned until the
        states converge, which takes a few bytes in search mode.
        """
        table = self.transitions.ravel()
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for position, column in enumerate(lanes):
            states[position] = state = table.take((state << 8) | column)
        states = states.T.ravel()[: len(data)]
        pending_offsets = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending_offsets) >= _MIN_LANES:
            state = table.take(
                (states[pending_offsets - 1] << 8) | data[pending_offsets]
            )
            changed_offsets = pending_offsets[state != states[pending_offsets]]
            states[pending_offsets] = state
            pending_offsets = changed_offsets[changed_offsets + 1 < len(data)] + 1
        for start in pending_offsets:
            self._walk_until_agreeing(data, states, int(start))
        return states

    def longest_match(self, text: bytes, start: int) -> int | None:
        """Return the end offset of the longest match of any pattern at ``start``, or ``None``."""
        transitions, is_accepting, is_sink = self._as_lists
        state, end = 0, start if is_accepting[0] else None
        for position in range(start, len(text)):
            state = transitions[state][text[position]]
            if is_accepting[state]:
                end = position + 1
            elif is_sink[state]:
                break
        return end

    def _walk_until_agreeing(
        self, data: np.ndarray, states: np.ndarray, start: int
    ) -> None:
        transitions = self._as_lists[0]
        text = memoryview(data)
        states_view = memoryview(states)
        for position in range(start, len(text)):
            state = transitions[states_view[position - 1]][text[position]]
            if state == states_view[position]:
                return
            states_view[position] = state

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool], list[bool]]:
        is_sink = (self.transitions == np.arange(len(self.transitions))[:, None]).all(
            axis=1
        )
        return (
            self.transitions.tolist(),
            self.accepts.any(axis=1).tolist(),
            is_sink.tolist(),
        )


def compile_patterns(
    patterns: Sequence[str], search: bool = False, backwards: bool = False
) -> Automaton:
    """Compile all patterns into one DFA using subset construction and minimisation.

    With ``search``, a match may begin at any byte. With ``backwards``, the DFA reads reversed text.
    """
    nfa = _NFA(backwards)
    start = nfa.new_node()
    if search:
        nfa.moves[start].append((frozenset(range(256)), start))
    accept_nodes = []
    for pattern in patterns:
        if not pattern.isascii():
            raise ValueError(f"patterns must be ASCII: {pattern!r}")
        parsed = parser.parse(pattern.encode())
        accept_nodes.append(
            nfa.sequence(parsed, parsed.state.flags, nfa.new_node(start))
        )
    return _minimise(_determinise(nfa, start, accept_nodes))


class _NFA:
    """An NFA with epsilon transitions. Each builder takes an entry node and returns an exit node."""

    def __init__(self, backwards: bool) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self._skips: list[list[int]] = []
        self._backwards = backwards

    def new_node(self, *predecessors: int) -> int:
        self.moves.append([])
        self._skips.append([])
        for source in predecessors:
            self._skips[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self._skips[node]
        return frozenset(visited)

    def sequence(self, items: Sequence, flags: int, node: int) -> int:
        for opcode, argument in reversed(items) if self._backwards else items:
            node = self._item(opcode, argument, flags, node)
        return node

    def _item(self, opcode: int, argument, flags: int, node: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = argument
            return self.sequence(items, (flags | add_flags) & ~del_flags, node)
        if opcode is syntax.BRANCH:
            exit_nodes = [
                self.sequence(items, flags, self.new_node(node))
                for items in argument[1]
            ]
            return self.new_node(*exit_nodes)
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*argument, flags, node)
        next_node = self.new_node()
        self.moves[node].append((_matching_bytes(opcode, argument, flags), next_node))
        return next_node

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, flags: int, node: int
    ) -> int:
        for _ in range(min_count):
            node = self.sequence(items, flags, node)
        exit_nodes = [self.new_node(node)]
        if max_count is syntax.MAXREPEAT:
            self._skips[self.sequence(items, flags, exit_nodes[0])].append(
                exit_nodes[0]
            )
        else:
            for _ in range(max_count - min_count):
                exit_nodes.append(self.sequence(items, flags, exit_nodes[-1]))
        return self.new_node(*exit_nodes)


def _matching_bytes(opcode: int, argument, flags: int) -> frozenset[int]:
    if opcode is syntax.IN:
        byte_sets = [
            _matching_bytes(*item, flags)
            for item in argument
            if item[0] is not syntax.NEGATE
        ]
        members = frozenset().union(*byte_sets)
        return _TEXT_BYTES - members if argument[0][0] is syntax.NEGATE else members
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _matching_bytes(syntax.LITERAL, argument, flags)
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - set(b"\n")
    if opcode is syntax.CATEGORY:
        return frozenset(
            b"".join(re.findall(_CATEGORIES[argument], bytes(_TEXT_BYTES)))
        )
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        members = bytes(range(first, last + 1))
        return _TEXT_BYTES & set(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    raise ValueError(f"an automaton over bytes cannot express {opcode}")


def _determinise(nfa: _NFA, start: int, accept_nodes: list[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction, with one state per reachable node set."""
    subsets = [nfa.closure([start])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for node in subset for edge in nfa.moves[node]]
        bytes_by_targets = defaultdict(list)
        for byte in range(256):
            bytes_by_targets[
                tuple(target for symbols, target in edges if byte in symbols)
            ].append(byte)
        transitions.append(np.empty(256, np.int32))
        for targets, symbols in bytes_by_targets.items():
            if (next_subset := nfa.closure(targets)) not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1][symbols] = state_ids[next_subset]
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repetitions"
            )
    accepts = [
        [accept_node in subset for accept_node in accept_nodes] for subset in subsets
    ]
    return Automaton(np.array(transitions), np.array(accepts, bool))


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA: partition states by accepted patterns, then refine by transitions until stable."""
    distinct_transitions = np.unique(automaton.transitions, axis=1)
    blocks = _factorise_rows(automaton.accepts)
    while True:
        refined_blocks = _factorise_rows(
            np.column_stack([blocks, blocks[distinct_transitions]])
        )
        if refined_blocks.max() == blocks.max():
            break
        blocks = refined_blocks
    representatives = np.unique(blocks, return_index=True)[1]
    return Automaton(
        blocks[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )
