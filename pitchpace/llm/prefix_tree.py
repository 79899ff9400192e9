"""A prefix tree over sorted token sets for batched set similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for
all of them. A probe is pruned at the first node where its overlap upper bound is too low for even
the smallest set in the subtree. The bound is the current overlap plus the remaining tokens of the
probe or of the subtree's longest set, whichever is fewer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes are processed in batches whose token membership matrix has at most this many cells.
MAX_TABLE_CELLS = 1 << 25


class TokenSets(NamedTuple):
    """Each set's tokens in ascending order, and its full size including tokens unique to that set."""

    tokens: list[np.ndarray]
    sizes: np.ndarray


class ProbeMatch(NamedTuple):
    """Probes that match the stored sets ending at a node.

    The sets differ only in size and are ordered smallest first. Each probe has the same overlap with
    all of them, and is similar to the first ``n_similar``.
    """

    probes: np.ndarray
    overlaps: np.ndarray
    n_similar: np.ndarray
    stored: np.ndarray


# Takes probes and the stored sets in a node's subtree, and returns a mask of the probes to keep.
ProbeFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(slots=True)
class _Node:
    edge: np.ndarray
    below: np.ndarray
    n_ending: int
    most_left: int
    smallest: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """An index of non-empty sets for finding matches with Jaccard similarity >= ``threshold``."""

    def __init__(self, stored: TokenSets, threshold: Fraction) -> None:
        self._sizes = stored.sizes
        self._threshold = threshold
        self._branches = _branches(stored)
        # Prefix filter: any similar set must contain at least one of these leading tokens.
        prefixes = [
            tokens[: len(tokens) - math.ceil(threshold * int(size)) + 1]
            for tokens, size in zip(*stored, strict=True)
        ]
        self._entrances = [
            np.unique(np.concatenate([prefixes[set_id] for set_id in branch.below]))
            for branch in self._branches
        ]

    def pairs(self, probes: TokenSets) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield all similar pairs, batched as (probe indices, stored set index, overlaps)."""
        for match in self.arrivals(probes):
            for position, set_id in enumerate(match.stored[: match.n_similar.max()]):
                is_similar = match.n_similar > position
                yield match.probes[is_similar], set_id, match.overlaps[is_similar]

    def partner_weights(
        self, probes: TokenSets, weights: np.ndarray, self_ids: np.ndarray
    ) -> np.ndarray:
        """Sum the ``weights`` of each probe's similar stored sets without enumerating pairs.

        ``self_ids`` holds each probe's own index among the stored sets, or -1 if it is not stored.
        Self-matches are excluded.
        """
        totals = np.zeros(len(self_ids), np.int64)
        sentinel = len(weights)
        positions = np.full(len(weights) + 1, sentinel)
        for probe_ids, _, n_similar, set_ids in self.arrivals(probes):
            totals[probe_ids] += np.cumsum(weights[set_ids])[n_similar - 1]
            positions[set_ids] = np.arange(len(set_ids))
            self_matches = probe_ids[positions[self_ids[probe_ids]] < n_similar]
            totals[self_matches] -= weights[self_ids[self_matches]]
            positions[set_ids] = sentinel
        return totals

    def connect(
        self, probes: TokenSets, probe_groups: np.ndarray, stored_groups: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of group labels connected by similar pairs, without enumerating the pairs.

        Groups are merged during traversal, and a probe skips subtrees entirely within its own group,
        so a cluster of near-duplicates costs about one comparison per member.
        """
        labels = np.concatenate([probe_groups, stored_groups])
        probe_labels, stored_labels = np.split(labels, [len(probe_groups)])

        def has_other_groups(probe_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
            set_labels = stored_labels[set_ids]
            return (probe_labels[probe_ids] != set_labels[0]) | (
                set_labels != set_labels[0]
            ).any()

        # Each match is connected: all probes match its smallest set, and one matches every matched set.
        for match in self.arrivals(probes, has_other_groups):
            matched_sets = match.stored[: match.n_similar.max()]
            connected = np.union1d(
                probe_labels[match.probes], stored_labels[matched_sets]
            )
            if len(connected) > 1:
                labels[np.isin(labels, connected)] = connected[0]
                yield connected

    def arrivals(
        self, probes: TokenSets, predicate: ProbeFilter | None = None
    ) -> Iterator[ProbeMatch]:
        """Yield matches, searching only the branches with which a probe shares a prefix token."""
        for table in _build_probe_tables(probes, np.arange(len(probes.sizes))):
            for branch, prefix_tokens in zip(
                self._branches, self._entrances, strict=True
            ):
                if len(candidates := table.holders(prefix_tokens)):
                    yield from self._walk(branch, table, candidates, predicate)

    def _walk(
        self,
        branch: _Node,
        table: _ProbeTable,
        candidates: np.ndarray,
        predicate: ProbeFilter | None,
    ) -> Iterator[ProbeMatch]:
        stack = [(branch, candidates, np.zeros(len(candidates), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if predicate is not None:
                mask = predicate(table.probes[active], node.below)
                active, overlaps = active[mask], overlaps[mask]
            if not len(active):
                continue
            overlaps = overlaps + table.overlaps(active, node.edge)
            sizes = table.sizes[active]
            if node.n_ending:
                set_ids = node.below[: node.n_ending]
                max_sizes = self._largest_partner(overlaps, sizes)
                n_similar = np.searchsorted(self._sizes[set_ids], max_sizes, "right")
                if len(hit := np.flatnonzero(n_similar)):
                    yield ProbeMatch(
                        table.probes[active[hit]],
                        overlaps[hit],
                        n_similar[hit],
                        set_ids,
                    )
            if node.children:
                remaining = np.minimum(
                    table.left_after(active, node.edge[-1]), node.most_left
                )
                can_match = (
                    self._largest_partner(overlaps + remaining, sizes) >= node.smallest
                )
                if can_match.any():
                    child_state = active[can_match], overlaps[can_match]
                    stack += [(child, *child_state) for child in node.children]

    def _largest_partner(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the largest stored set size that satisfies overlap >= threshold * union."""
        max_union = overlaps * self._threshold.denominator // self._threshold.numerator
        return max_union + overlaps - sizes


class _ProbeTable:
    """Token membership matrix for a batch of probes. Methods use 0-based indices within the batch."""

    def __init__(
        self,
        probe_ids: np.ndarray,
        sets: TokenSets,
        vocabulary: np.ndarray,
        ranks: np.ndarray,
    ) -> None:
        self.probes = probe_ids
        self.sizes = sets.sizes[probe_ids]
        lengths = [len(sets.tokens[probe_id]) for probe_id in probe_ids]
        local_indices = np.repeat(np.arange(len(probe_ids)), lengths)
        self._vocabulary = vocabulary
        self._ends = np.cumsum(lengths)
        self._cells = local_indices * len(vocabulary) + ranks
        self._holds = np.zeros((len(vocabulary), len(probe_ids)), bool)
        self._holds[ranks, local_indices] = True

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._holds[self._ranks(tokens)].any(axis=0))

    def overlaps(self, active: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self._holds[self._ranks(tokens)[:, None], active].sum(axis=0)

    def left_after(self, active: np.ndarray, token: int) -> np.ndarray:
        next_cells = active * len(self._vocabulary) + np.searchsorted(
            self._vocabulary, token, "right"
        )
        return self._ends[active] - np.searchsorted(self._cells, next_cells)

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._vocabulary, tokens)
        return ranks[self._vocabulary.take(ranks, mode="clip") == tokens]


def _build_probe_tables(
    sets: TokenSets, probe_ids: np.ndarray
) -> Iterator[_ProbeTable]:
    """Yield probe tables, recursively splitting batches that exceed ``MAX_TABLE_CELLS``.

    Near-duplicates have a small combined vocabulary, so thousands of them fit in one table.
    """
    if not len(probe_ids):
        return
    tokens = np.concatenate([sets.tokens[probe_id] for probe_id in probe_ids])
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    n_batches = math.ceil(math.sqrt(len(vocabulary) * len(probe_ids) / MAX_TABLE_CELLS))
    if min(n_batches, len(probe_ids)) == 1:
        yield _ProbeTable(probe_ids, sets, vocabulary, ranks)
    else:
        for batch in np.array_split(probe_ids, n_batches):
            yield from _build_probe_tables(sets, batch)


def _branches(stored: TokenSets) -> list[_Node]:
    """Build the tree and return the root's children. Sorting makes each subtree's sets contiguous."""
    sort_keys = [tokens.astype(">i8").tobytes() for tokens in stored.tokens]
    order = sorted(
        range(len(sort_keys)),
        key=lambda set_id: (sort_keys[set_id], stored.sizes[set_id]),
    )
    order = np.array(order, np.int64)
    paths = [stored.tokens[set_id] for set_id in order]
    sizes = stored.sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [0, *(_common_prefix_length(*pair) for pair in pairwise(paths))]
    )

    branches: list[_Node] = []
    stack = [(branches, 0, len(paths), 0)]
    while stack:
        siblings, start, stop, depth = stack.pop()
        child_starts = start + np.flatnonzero(prefix_lengths[start:stop] <= depth)
        for first, end in pairwise([*child_starts, stop]):
            child_depth = prefix_lengths[first + 1 : end].min(initial=lengths[first])
            remaining = lengths[first:end] - child_depth
            n_ending = len(remaining) - np.count_nonzero(remaining)
            edge = paths[first][depth:child_depth]
            min_size = sizes[first:end].min()
            siblings.append(
                _Node(edge, order[first:end], n_ending, remaining.max(), min_size)
            )
            if n_ending < len(remaining):
                stack.append(
                    (siblings[-1].children, first + n_ending, end, child_depth)
                )
    return branches


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    n = min(len(left), len(right))
    differs = left[:n] != right[:n]
    return int(differs.argmax()) if differs.any() else n
