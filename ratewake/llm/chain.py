"""Batched forward-backward algorithm for linear-chain models."""

from itertools import pairwise

import numpy as np

from ratewake.llm.arrays import lengths_to_offsets, ranges


class Posterior:
    """Posterior label distribution of concatenated chains, computed from their log potentials.

    ``emissions`` has one row per position and one column per label; ``transitions[a, b]`` scores
    label ``b`` following ``a``. Positions are packed by time step, longest chain first, so that
    a single matrix product advances all chains.
    """

    def __init__(
        self, emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        time_steps = ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        self._place = step_offsets[time_steps] + np.repeat(rank, lengths)
        step_slices = [slice(*span) for span in pairwise(step_offsets.tolist())]
        self._moves = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(step_slices)
        ]
        self._factors = np.exp(transitions - transitions.max())
        self._ones = np.ones((len(transitions), 1))

        self._evidence = np.empty(emissions.shape)
        row_max = np.maximum.reduce(list(emissions.T))[:, None]
        self._evidence[self._place] = np.exp(emissions - row_max)
        self._forward = self._evidence.copy()
        self._backward = np.ones(emissions.shape)
        for prev, curr in self._moves:
            self._forward[curr] *= self._scaled(self._forward[prev] @ self._factors)
        for prev, curr in reversed(self._moves):
            weighted_beta = self._evidence[curr] * self._backward[curr]
            self._backward[prev] = self._scaled(weighted_beta @ self._factors.T)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ self._ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return self._scaled(self._forward * self._backward).take(self._place, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all chains."""
        total = np.zeros_like(self._factors)
        for prev, curr in self._moves:
            alpha = self._forward[prev]
            weighted_beta = self._evidence[curr] * self._backward[curr]
            total += alpha.T @ (
                weighted_beta / ((alpha @ self._factors * weighted_beta) @ self._ones)
            )
        return total * self._factors
