"""The forward-backward algorithm for hidden Markov models, vectorized over sequences.

Sequences are processed together, one position per step. Long sequences are split into windows that
are batched in the same way: the product of each window's matrices gives the exact forward and
backward vectors at its boundaries. The window size therefore bounds memory use and the number of
steps without affecting results.

Intermediate arrays have windows on the last axis, so that NumPy's innermost loops are long.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pitchpace.llm.batches import lengths_to_offsets, slice_by_size

WINDOW = 2048

# Symbols buffered per forward pass. Each one stores two values per state.
_SYMBOLS_PER_PASS = 1_000_000


class _Windows(NamedTuple):
    """Windows, longest first, each with its initial state prediction and final backward vector."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray

    def take(self, indexes: slice | np.ndarray) -> _Windows:
        return _Windows(*(column[indexes] for column in self))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``initial[state]``, ``transition[state, next]`` and ``emission[symbol, state]``.

    The recursions use the dtype of these arrays. Results are accumulated in double precision.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window_size: int = WINDOW
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        windows, _ = self._cut(symbols, offsets, window_size)
        totals = np.zeros(len(windows.start))
        predicted = windows.entering.T
        for position, n_active in enumerate(_count_active_windows(windows.length)):
            belief = self._emissions(symbols.take(windows.start[:n_active] + position))
            predicted, scale = self._forward(belief, predicted)
            totals[:n_active] += np.log10(scale)
        return np.bincount(windows.sequence, totals, len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, window_size: int = WINDOW
    ) -> np.ndarray:
        """Return expected emission, transition and initial-state counts, stacked in that order."""
        n_symbols, n_states = self.emission.shape
        windows, transition_stats = self._cut(symbols, offsets, window_size)
        emission_counts = np.zeros((n_states, n_symbols))
        initial_counts = np.zeros(n_states)
        buffer_size = min(max(_SYMBOLS_PER_PASS, window_size), len(symbols))
        observed = np.empty(buffer_size, np.intp)
        beliefs, scaled_emissions = np.empty(
            (2, n_states, buffer_size), self.emission.dtype
        )
        for batch in map(
            windows.take, slice_by_size(windows.length, _SYMBOLS_PER_PASS)
        ):
            steps = [
                slice(*bounds)
                for bounds in pairwise(
                    lengths_to_offsets(_count_active_windows(batch.length))
                )
            ]
            predicted = batch.entering.T
            for position, step in enumerate(steps):
                observed[step] = symbols.take(
                    batch.start[: step.stop - step.start] + position
                )
                belief = self._emissions(observed[step])
                emissions = belief.copy()
                predicted, scale = self._forward(belief, predicted)
                beliefs[:, step] = belief
                np.divide(emissions, scale, out=scaled_emissions[:, step])

            backward = batch.leaving.T.astype(beliefs.dtype, order="C")
            next_message = backward[:, :0]
            for step in reversed(steps):
                belief = beliefs[:, step]
                continuing = slice(next_message.shape[1])
                transition_stats += belief[:, continuing] @ next_message.T
                np.matmul(self.transition, next_message, out=backward[:, continuing])
                belief *= backward[:, : belief.shape[1]]
                next_message = (
                    scaled_emissions[:, step] * backward[:, : belief.shape[1]]
                )

            initial_counts += beliefs[:, steps[0]] @ (
                batch.start == offsets[batch.sequence]
            )
            for counts, posteriors in zip(
                emission_counts, beliefs[:, : steps[-1].stop], strict=True
            ):
                np.add.at(
                    counts, observed[: len(posteriors)], posteriors.astype(np.float64)
                )
        return np.vstack(
            [emission_counts.T, transition_stats * self.transition, initial_counts]
        )

    def _cut(
        self, symbols: np.ndarray, offsets: np.ndarray, window_size: int
    ) -> tuple[_Windows, np.ndarray]:
        """Split sequences into windows.

        Returns the windows and the expected transition counts across their boundaries, divided by
        the transition probabilities.
        """
        n_states = len(self.initial)
        n_windows = -(-np.diff(offsets) // window_size)
        sequence = np.repeat(np.arange(len(n_windows)), n_windows)
        window_index = (
            np.arange(len(sequence)) - lengths_to_offsets(n_windows)[sequence]
        )
        start = offsets[sequence] + window_size * window_index
        length = np.minimum(offsets[sequence + 1] - start, window_size)
        predicted = np.tile(self.initial, (len(start), 1))
        backward = np.ones_like(predicted)
        transition_stats = np.zeros((n_states, n_states))

        longest_first = np.argsort(-length, kind="stable")
        split_windows = longest_first[n_windows[sequence[longest_first]] > 1]
        products = dict(
            zip(
                split_windows,
                self._products(symbols, start[split_windows], length[split_windows]),
            )
        )
        continuation_windows = np.flatnonzero(window_index)
        boundary_beliefs = {}
        for i in continuation_windows:
            belief = predicted[i - 1] @ products[i - 1]
            boundary_beliefs[i] = belief / belief.sum()
            predicted[i] = boundary_beliefs[i] @ self.transition
        for i in continuation_windows[::-1]:
            next_message = products[i] @ backward[i]
            next_message /= predicted[i] @ next_message
            backward[i - 1] = self.transition @ next_message
            transition_stats += np.outer(boundary_beliefs[i], next_message)
        return (
            _Windows(sequence, start, length, predicted, backward).take(longest_first),
            transition_stats,
        )

    def _products(
        self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Return P(symbols, last state | first state) for each window, up to a scale factor."""
        products = np.eye(len(self.initial), dtype=self.emission.dtype)[:, :, None]
        products = products.repeat(len(start), axis=2)
        for position, n_active in enumerate(_count_active_windows(length)):
            active = products[:, :, :n_active]
            emissions = self._emissions(symbols.take(start[:n_active] + position))
            emissions /= active.sum(axis=(0, 1))
            np.multiply(
                self.transition.T @ active if position else active,
                emissions,
                out=active,
            )
        return products.transpose(2, 0, 1)

    def _emissions(self, observed: np.ndarray) -> np.ndarray:
        return self.emission.take(observed, axis=0).T.copy()

    def _forward(
        self, belief: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one scaled forward step, converting emission probabilities to beliefs in place.

        Returns the next state prediction and the normalization factors. The product of a
        sequence's factors is its likelihood.
        """
        belief *= predicted[:, : belief.shape[1]]
        scale = belief.sum(axis=0)
        belief /= scale
        return self.transition.T @ belief, scale


def _count_active_windows(lengths: np.ndarray) -> np.ndarray:
    """Count the windows that are still active at each position."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
