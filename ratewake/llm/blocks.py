"""Compute corpus-wide counts for every word position without shuffling one row per word.

Documents are hash-partitioned by key into bounded-size *blocks*, and the hash space is split into
bounded-size *shards*. A block sends each shard one *message*, a packed array of its distinct keys
in that shard, and receives one array of replies in the same order. The number of blocks and shards
scales with the corpus, and a hot key is shuffled at most once per block.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from ratewake.llm.arrays import changes, pack_binary, unpack_binary
from ratewake.llm.frames import SLICE_BYTES, Columns, OutputSchema
from ratewake.operators.ranking import get_shuffle_partitions

Step = Callable[..., Columns]

BLOCKS_PER_SHARD = 4
_MAX_BLOCKS_PER_TASK = 64
_MAX_BLOCK_BYTES = 32 << 20
# Source text per message, sized so that the keys outweigh the per-row overhead.
_TEXT_BYTES_PER_MESSAGE = 160


def choose_block_bytes(total_bytes: int) -> int:
    """Return the smallest block size that amortizes message overhead, capped to fit task memory.

    There are blocks * shards messages, so block size must scale with the square root of corpus size.
    """
    target_bytes = math.isqrt(_TEXT_BYTES_PER_MESSAGE * total_bytes // BLOCKS_PER_SHARD)
    return min(max(target_bytes, SLICE_BYTES), _MAX_BLOCK_BYTES)


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a block as its ``text`` bytes plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)) + 32


class BlockPartitioner:
    """Hash-partition ``total_bytes`` of documents by ``keys`` into blocks of about ``block_bytes``.

    Blocks and shards are assigned round-robin to balance tasks. All uses of the blocks within a
    query plan reuse the same shuffle. If ``block_bytes`` is None, it is derived from the corpus
    size. Rows with equal keys share a block, so the text must not be heavily skewed by key.
    """

    def __init__(
        self,
        docs: DataFrame,
        total_bytes: int | None,
        block_bytes: int | None,
        keys: Sequence[str] = ("doc_id", "text"),
    ):
        self.block_bytes = block_bytes or choose_block_bytes(total_bytes or 0)
        self.count = math.ceil((total_bytes or 1) / self.block_bytes)
        self.shards = math.ceil(self.count / BLOCKS_PER_SHARD)
        self._tasks = max(
            get_shuffle_partitions(docs), math.ceil(self.count / _MAX_BLOCKS_PER_TASK)
        )
        self._keys = keys
        self._docs = self.addressed(docs)

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column computed by hashing each row's keys."""
        block_id = pmod(xxhash64(*self._keys), lit(self.count))
        return df.withColumn("block", block_id.cast("int"))

    def each_block(
        self, func: Step, schema: OutputSchema, messages: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, cogrouped with ``messages`` if provided."""
        blocks = self._grouped(self._docs, "block", self.count)
        if messages is None:
            return blocks.applyInArrow(
                lambda docs: schema.table(func(docs)), schema.spark
            )
        cogrouped = blocks.cogroup(self._grouped(messages, "block", self.count))
        return cogrouped.applyInArrow(
            lambda docs, block_messages: schema.table(func(docs, block_messages)),
            schema.spark,
        )

    def each_shard(
        self, func: Step, schema: OutputSchema, messages: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each shard's messages."""
        shards = self._grouped(messages, "shard", self.shards)
        return shards.applyInArrow(
            lambda shard_messages: schema.table(func(shard_messages)), schema.spark
        )

    def _grouped(self, df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
        # Both cogroup sides derive from the documents; re-alias to avoid ambiguous column references.
        df = df.repartitionById(min(num_groups, self._tasks), id_col).toDF(*df.columns)
        return df.groupBy(id_col)


def to_shard_keys(hashes: np.ndarray, num_shards: int, key_bits: int) -> np.ndarray:
    """Encode each hash as a shard ID in the high bits and an independent key in the low ``key_bits``."""
    shift = np.uint64(key_bits)
    return ((hashes >> shift) % np.uint64(num_shards)) << shift | hashes & np.uint64(
        2**key_bits - 1
    )


def build_shard_messages(
    block_id: int, shard_ids: np.ndarray, **payloads: np.ndarray
) -> Columns:
    """Pack a block's entries into one row per shard. Each shard's entries must be contiguous."""
    starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    shards = shard_ids[starts].astype(np.int32)
    packed = {name: pack_binary(values, offsets) for name, values in payloads.items()}
    return {"block": np.full_like(shards, block_id), "shard": shards, **packed}


def gather_replies(replies: pa.Table, column: str, dtype) -> np.ndarray:
    """Concatenate the shard replies for a block, in the order of the block's entries."""
    return unpack_binary(replies.sort_by("shard")[column], dtype)[0]
