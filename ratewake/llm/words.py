"""Vectorized word splitting and hashing for batches of texts, with no Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from ratewake.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_binary,
    ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def in_class(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Compute ``lookup_table[data]`` for a ``byte_class``, several times faster than indexing."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


@dataclass
class Words:
    """Word spans over a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; the words of text ``t`` start at ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> "Words":
        """Split texts into maximal runs of non-separator bytes. A null text has no words."""
        data, text_offsets = get_byte_buffers(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = in_class(data, ~separators)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
    ) -> "Words":
        """Split texts before each byte marked in ``split_mask``, without dropping any bytes."""
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, text_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def _eights(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def read(self, byte_offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset as a little-endian integer."""
        return self._eights[byte_offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.read(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_idx] - 1) // 8
        block_offsets = 8 * ranges(1, tail_block_counts)
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        tail_blocks = self.read(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        tail_blocks = mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_idx] += segment_sums(
            tail_blocks, lengths_to_offsets(tail_block_counts), np.uint64
        )
        return mix64(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash every sliding window of ``width`` words. Index the result with ``window_starts``.

        The window width doubles at each step. Different seeds give independent hashes.
        """
        multiplier = np.uint64((2 * seed + 1) * int(GOLDEN_GAMMA) % 2**64)
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
            current_width += step
        return hashes

    def distinct(
        self, indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode all words, or only those at ``indices``.

        Returns each word's code and the index of one representative word per code.
        """
        codes, unique_hashes = pd.factorize(
            self.hashes if indices is None else self.hashes[indices]
        )
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[codes] = np.arange(len(codes)) if indices is None else indices
        return codes, representatives

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[ranges(self.starts[indices], lengths)]
        return pack_binary(data, lengths_to_offsets(lengths)).view(pa.string())
