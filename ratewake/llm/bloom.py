"""A bounded-size Bloom filter, built with Spark and probed on executors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# Each probe derives its bit index from the 64-bit key, right-shifted by one of these amounts.
_SHIFTS = (0, 12, 24, 36)
_BITS_PER_KEY = 256
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """Filter with no false negatives. Capped at 32 MB, so false positives rise beyond 1M keys."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build a filter from a materialized single-column table of well-mixed 64-bit hashes."""
        num_bits = min(
            1 << (_BITS_PER_KEY * (keys.count() + 1)).bit_length(), _MAX_BITS
        )
        probes = (
            shiftrightunsigned(keys[0], shift).bitwiseAND(num_bits - 1)
            for shift in _SHIFTS
        )
        cells = (
            keys.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, "<i8")
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_indices = (hashes >> np.uint64(shift)).view(np.int64) & (
                8 * len(self.bits) - 1
            )
            hits = np.flatnonzero(
                self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices
