"""Weighted shingle sets: IDF weighting, MinHash signatures and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewake.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)
from ratewake.llm.words import Words

# Shingles shared by fewer pairs than this are summed pair by pair; the rest use a matrix product.
_SPARSE_PAIRS = 128
_DENSE_COLUMNS = 1024


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle of ``width`` lowercased words.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = Words.split(pc.utf8_lower(texts))
    starts = words.window_starts(width)
    short_text_ids = np.flatnonzero((words.counts > 0) & (words.counts < width))
    word_counts = words.counts[short_text_ids]
    positional_hashes = words.hashes[
        ranges(words.offsets[short_text_ids], word_counts)
    ] + ranges(1, word_counts).view(np.uint64)
    short_text_hashes = segment_sums(
        mix64(positional_hashes), lengths_to_offsets(word_counts), np.uint64
    )
    text_ids = np.concatenate([words.owners[starts], short_text_ids])
    return text_ids, np.concatenate(
        [words.window_hashes(width)[starts], short_text_hashes]
    )


@dataclass(frozen=True)
class InverseDocumentFrequency:
    """Smoothed IDF, ``1 + ln((1 + texts) / (1 + frequency))``, raised to ``power``."""

    texts: int
    power: float

    def __call__(self, frequencies: np.ndarray) -> np.ndarray:
        inverse_frequency = (1 + self.texts) / (1 + frequencies.astype(np.float64))
        return (1 + np.log(inverse_frequency.clip(min=1))) ** self.power


def weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute MinHash signatures using improved consistent weighted sampling (Ioffe, 2010).

    Sets must be non-empty. Two signatures match in a given column with probability equal to the
    sets' weighted Jaccard similarity. Each key's random variables are derived from its hash, so
    they are identical across tasks.
    """
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    sizes = np.diff(offsets)
    set_ids = lengths_to_segment_ids(sizes)
    log_weights = np.log(weights).astype(np.float32)
    signatures = np.empty((len(sizes), num_samples), np.uint64)
    rng_state = mix64(unique_keys)
    for sample in range(num_samples if len(sizes) else 0):
        rng_state = mix64(rng_state + GOLDEN_GAMMA)
        uniform = (
            rng_state.view(np.uint16).reshape(-1, 4).T + np.float32(0.5)
        ) / np.float32(2**16)
        step = -np.log(uniform[0] * uniform[1])[key_idx]
        log_scale = np.log(-np.log(uniform[2] * uniform[3]))[key_idx]
        shift = ((rng_state * GOLDEN_GAMMA) >> np.uint64(40)).astype(np.float32)[
            key_idx
        ] / np.float32(2**24)

        level = np.floor(log_weights / step + shift)
        log_value = log_scale - step * (level - shift + 1)
        min_log_value = np.repeat(np.minimum.reduceat(log_value, offsets[:-1]), sizes)
        min_idx = np.flatnonzero(log_value == min_log_value)
        min_idx = min_idx[changes(set_ids[min_idx])]
        sampled_levels = level[min_idx].astype(np.int64).view(np.uint64)
        signatures[:, sample] = mix64(rng_state[key_idx[min_idx]] + sampled_levels)
    return signatures


@dataclass(frozen=True)
class WeightedSets:
    """Shingles for a batch of texts, with per-shingle counts and IDF, and per-text total weights.

    Shingles unique to one text may be omitted, since they only contribute to the totals.
    """

    keys: np.ndarray
    counts: np.ndarray
    idf: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray

    def similarities(self, other: "WeightedSets") -> np.ndarray:
        """Return exact pairwise weighted Jaccard similarities (sum of minima / sum of maxima)."""
        intersection = self._sums_of_minima(other)
        return intersection / (self.totals[:, None] + other.totals - intersection)

    def _postings(self) -> tuple[np.ndarray, ...]:
        """Build an inverted index with each element's weight and posting list of set ids.

        The n-th occurrence of a shingle is treated as a separate element, so the minimum of two
        counts becomes the size of an intersection.
        """
        key_idx = lengths_to_segment_ids(self.counts)
        elements = (
            self.keys[key_idx] + ranges(0, self.counts).view(np.uint64) * GOLDEN_GAMMA
        )
        order = np.argsort(elements)
        elements = elements[order]
        key_idx = key_idx[order]
        starts = np.flatnonzero(changes(elements))
        set_ids = lengths_to_segment_ids(np.diff(self.offsets))[key_idx]
        sizes = np.diff(starts, append=len(key_idx))
        return elements[starts], self.idf[key_idx[starts]], starts, sizes, set_ids

    def _sums_of_minima(self, other: "WeightedSets") -> np.ndarray:
        elements, weights, starts, sizes, set_ids = self._postings()
        other_elements, _, other_starts, other_sizes, other_set_ids = other._postings()
        _, self_idx, other_idx = np.intersect1d(
            elements, other_elements, True, return_indices=True
        )
        weights = weights[self_idx]
        starts = starts[self_idx]
        sizes = sizes[self_idx]
        other_starts = other_starts[other_idx]
        other_sizes = other_sizes[other_idx]
        num_rows = len(self.totals)
        num_cols = len(other.totals)

        is_sparse = sizes * other_sizes < _SPARSE_PAIRS
        sparse_idx = np.repeat(np.flatnonzero(is_sparse), sizes[is_sparse])
        match_counts = other_sizes[sparse_idx]
        rows = np.repeat(
            set_ids[ranges(starts[is_sparse], sizes[is_sparse])], match_counts
        )
        flat_idx = (
            rows * num_cols
            + other_set_ids[ranges(other_starts[sparse_idx], match_counts)]
        )
        sums = np.bincount(
            flat_idx, np.repeat(weights[sparse_idx], match_counts), num_rows * num_cols
        )
        sums = sums.astype(np.float64).reshape(num_rows, num_cols)

        dense_idx = np.flatnonzero(~is_sparse)
        for chunk_start in range(0, len(dense_idx), _DENSE_COLUMNS):
            chunk = dense_idx[chunk_start : chunk_start + _DENSE_COLUMNS]
            left = _incidence_matrix(num_rows, set_ids, starts[chunk], sizes[chunk])
            right = _incidence_matrix(
                num_cols, other_set_ids, other_starts[chunk], other_sizes[chunk]
            )
            sums += (left * weights[chunk]) @ right.T
        return sums


def _incidence_matrix(
    num_sets: int, set_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((num_sets, len(sizes)))
    matrix[set_ids[ranges(starts, sizes)], lengths_to_segment_ids(sizes)] = 1
    return matrix


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given the edge endpoints."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
