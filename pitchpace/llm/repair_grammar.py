"""Minimum-cost repair of a conversation's role sequence, using weighted CYK parsing.

A valid conversation is empty, or an optional system turn followed by user/assistant turn pairs.
A nonterminal is a pair of states, and derives the spans that can be edited to transition from the
first state to the second. The grammar is in Chomsky normal form::

    (p, r) -> (p, q) (q, r)
    (p, q) -> a turn whose original or reassigned role transitions from p to q
    (p, p) -> a deleted turn

A chart cell holds the minimum (cost, edits) for each nonterminal, where edits is an edit script
with one letter per operation. Of two equal-cost scripts for the same span, neither is a prefix of
the other, so a span's lexicographically smallest script is the concatenation of those of its parts.

Combining spans is associative. Long conversations are therefore parsed in charts of bounded width,
whose root cells become the leaves of the next chart, and the result is still optimal.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import product

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Initials of the system, user and assistant roles, plus "?" for any other role.
ROLE_INITIALS = "sua?"
SOUND, TRUNCATED, DUPLICATE, BLANK = CONDITIONS = (
    "sound",
    "truncated",
    "duplicate",
    "blank",
)

CHART_WIDTH = 12
_MAX_CACHED_SPANS = 20_000

# States are named after the most recent role; "^" is the start state.
_STATES = "^sua"
_TRANSITIONS = ("^s", "^u", "su", "ua", "au")
_ACCEPTING_SPANS = ("^^", "^a")
LEGAL_TRANSITIONS = tuple(pair for pair in _TRANSITIONS if "^" not in pair)

Repair = tuple[int, str]
ChartCell = dict[str, Repair]


@dataclass(frozen=True)
class RepairCosts:
    """Edit costs. ``truncated`` is a penalty for each truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )


def symbol(initial: str, condition: str) -> int:
    """Encode a turn's role initial and condition as a one-byte terminal symbol."""
    return CONDITIONS.index(condition) * len(ROLE_INITIALS) + ROLE_INITIALS.index(
        initial
    )


class RepairParser:
    """Per-task CYK parser. Caches chart cells because short spans recur."""

    def __init__(self, costs: RepairCosts = RepairCosts()) -> None:
        self._costs = costs
        self._known: dict[Hashable, ChartCell] = {}
        self._nothing = self._insertion_closure()
        self._leaves = {
            symbol(*turn): self._leaf(*turn)
            for turn in product(ROLE_INITIALS, CONDITIONS)
        }

    def parse(self, symbols: bytes) -> ChartCell:
        """Parse a span of turns and return its chart cell."""
        cells = []
        for start in range(0, len(symbols), CHART_WIDTH):
            if len(self._known) > _MAX_CACHED_SPANS:
                self._known.clear()
            span = symbols[start : start + CHART_WIDTH]
            cells.append(_fill_chart(span, self._leaves.get, self._known))
        return self.join(cells)

    def join(self, cells: Sequence[ChartCell]) -> ChartCell:
        """Merge the cells of consecutive spans into the cell for the combined span."""
        while len(cells) > 1:
            indices = range(len(cells))
            cells = [
                _fill_chart(indices[start : start + CHART_WIDTH], cells.__getitem__, {})
                for start in indices[::CHART_WIDTH]
            ]
        return cells[0] if cells else self._nothing

    def _insertion_closure(self) -> ChartCell:
        """Build the cell for the empty span, using insertions only."""
        inserts = {
            pair: (self._costs.insert, INSERT)
            for pair in _TRANSITIONS
            if pair[1] != "s"
        }
        closure = {state * 2: (0, "") for state in _STATES}
        while (
            extended := _apply_binary_rules([(closure, inserts)], dict(closure))
        ) != closure:
            closure = extended
        return closure

    def _leaf(self, initial: str, condition: str) -> ChartCell:
        """Build a leaf cell with insertions on both sides, so parent cells need not add any."""
        cell = {state * 2: (self._costs.delete, DELETE) for state in _STATES}
        if condition in (SOUND, TRUNCATED):
            penalty = self._costs.truncated * (condition == TRUNCATED)
            keep_edit = (penalty, KEEP)
            rerole_edit = (penalty + self._costs.rerole, REROLE)
            cell |= {pair: rerole_edit for pair in _TRANSITIONS if pair[1] != "s"}
            cell |= {pair: keep_edit for pair in _TRANSITIONS if pair[1] == initial}
        return _apply_binary_rules(
            [(self._nothing, _apply_binary_rules([(cell, self._nothing)], {}))], {}
        )


def get_best_repair(root_cell: ChartCell) -> Repair:
    """Return the minimum cost and its edit script from a conversation's root cell."""
    return min(root_cell[nonterminal] for nonterminal in _ACCEPTING_SPANS)


def _fill_chart(
    leaves: Sequence,
    get_leaf: Callable[[int], ChartCell],
    chart: dict[Hashable, ChartCell],
) -> ChartCell:
    """Fill the CYK chart bottom-up, trying every split of each span, and return the root cell."""
    if leaves not in chart:
        for length in range(1, len(leaves) + 1):
            for start in range(len(leaves) - length + 1):
                span = leaves[start : start + length]
                if span not in chart:
                    splits = (
                        (chart[span[:i]], chart[span[i:]]) for i in range(1, length)
                    )
                    chart[span] = (
                        _apply_binary_rules(splits, {})
                        if length > 1
                        else get_leaf(span[0])
                    )
    return chart[leaves]


def _apply_binary_rules(
    splits: Iterable[tuple[ChartCell, ChartCell]], cell: ChartCell
) -> ChartCell:
    """Update ``cell`` in place with the best repairs over all binary rules and splits."""
    for left, right in splits:
        for parent, left_child, right_child in _BINARY_RULES:
            if left_child in left and right_child in right:
                (left_cost, left_edits), (right_cost, right_edits) = (
                    left[left_child],
                    right[right_child],
                )
                candidate = left_cost + right_cost, left_edits + right_edits
                if parent not in cell or candidate < cell[parent]:
                    cell[parent] = candidate
    return cell


def _is_reachable(start: str, end: str) -> bool:
    """Check if ``end`` is reachable from ``start``. States "^" and "s" cannot be re-entered."""
    return _STATES.index(start) <= _STATES.index(end) or start + end in _TRANSITIONS


_BINARY_RULES = [
    (p + r, p + q, q + r)
    for p, q, r in product(_STATES, repeat=3)
    if _is_reachable(p, q) and _is_reachable(q, r)
]
