"""Exact substring deduplication with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its word windows. Sketches are merged per shard, so
   the merged sketch scales with the corpus and stays distributed. A count-min sketch (Cormode
   and Muthukrishnan, 2005) never underestimates, so a window with an estimate of 1 is unique.
2. Only candidate duplicates are grouped, by a 128-bit fingerprint of their words, first within
   each block and then across blocks. All but the first occurrence in each group are duplicates.
3. Each block removes the words covered by duplicate windows from its texts.

Texts are shuffled once, and all three steps reuse that shuffle. Only rows with a skewed id that
would overflow a block are sorted first, so they can be spread across blocks and keep their order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from ratewake.llm.arrays import (
    get_byte_buffers,
    changes,
    coverage_mask,
    mix64,
    null_unless,
    lengths_to_offsets,
    pack_binary,
    ranges,
    to_struct_list_array,
    unpack_binary,
)
from ratewake.llm.blocks import (
    BLOCKS_PER_SHARD,
    BlockPartitioner,
    to_shard_keys,
    gather_replies,
    choose_block_bytes,
    build_shard_messages,
    estimate_row_bytes,
)
from ratewake.llm.frames import (
    PassthroughColumns,
    Columns,
    OutputSchema,
    quoted_col,
    workspace,
)
from ratewake.llm.words import Words
from ratewake.sources.scratch import materialize

RESULT_COLUMNS = (
    "text string, n_words long, n_removed long, "
    "removed array<struct<first_word: long, n_words: long>>"
)
_KEY_BITS = 32


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    sketch_depth: int = 3,
    sketch_width: int | None = None,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also starts earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a
    document with a smaller integer id, or at a lower offset in the same document, always based on
    the original input. By default each sketch row has one counter per byte of text, and
    ``block_bytes`` is derived from the corpus size. Both affect performance only, not the result.

    Returns one row per input row: ``id_col``, the ``keep`` columns, the remaining ``text`` (with
    its original whitespace), ``n_words``, ``n_removed`` and the ``removed`` word spans.

    Null text stays null and has no words; text shorter than the window is unchanged. Null ids sort
    last. Rows with the same id are ordered by text, so the second of two identical rows is a
    duplicate. Other columns are ignored, result columns replace ``keep`` columns of the same name,
    and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passthrough = PassthroughColumns(docs, [id_col, *keep], RESULT_COLUMNS)
    ids = quoted_col(id_col).cast("long").alias("doc_id")
    texts = quoted_col(text_col).alias("text")
    docs = docs.select(ids, texts, *passthrough.columns)
    blocks = _partition_into_blocks(docs, block_bytes)
    width = sketch_width or BLOCKS_PER_SHARD * blocks.block_bytes
    steps = _DedupSteps(window, blocks.shards, CountMinSketch(sketch_depth, width))

    sketch_schema = OutputSchema("block int, shard int, keys binary, counts binary")
    estimate_schema = OutputSchema("block int, shard int, repeated binary")
    candidate_schema = OutputSchema(
        "block int, shard int, high binary, low binary, doc_ids binary, places binary, "
        "starts binary, known binary"
    )
    duplicate_schema = OutputSchema("block int, starts binary, known binary")

    sketches = blocks.each_block(steps.sketch, sketch_schema)
    estimates = blocks.each_shard(steps.merge, estimate_schema, sketches)
    candidates = blocks.each_block(steps.suspects, candidate_schema, estimates)
    duplicates = blocks.each_shard(steps.repeats, duplicate_schema, candidates)
    return passthrough.restore(
        blocks.each_block(steps.cut, passthrough.layout, duplicates)
    )


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int | None
) -> BlockPartitioner:
    """Partition documents into blocks of bounded size, even with skewed or null ids.

    Rows with a skewed id get a ``place`` that increases in text order and salts the partition key.
    All other rows have ``place`` 0, so rows with the same id are colocated in one block.
    """
    id_stats = docs.groupBy("doc_id").agg(
        F.sum(estimate_row_bytes()).alias("bytes"), count("*").alias("n")
    )
    dup_id_bytes = when(col("n") > 1, col("bytes"))
    total_bytes, max_dup_id_bytes = id_stats.agg(
        F.sum("bytes"), F.max(dup_id_bytes)
    ).first()
    block_bytes = block_bytes or choose_block_bytes(total_bytes or 0)
    salted = docs.withColumn("place", lit(0).cast("long"))
    if (max_dup_id_bytes or 0) > (skew_threshold := block_bytes // 4):
        skewed_ids = id_stats.filter(dup_id_bytes > skew_threshold).select(
            col("doc_id").alias("crowded")
        )
        skewed_ids = broadcast(materialize(skewed_ids))
        join_cond = expr("doc_id <=> crowded")
        with workspace(docs.sparkSession) as store:
            # A materialized row id breaks ties, so the sort can split a run of identical rows.
            row_id = monotonically_increasing_id()
            skewed_docs = store(
                docs.join(skewed_ids, join_cond, "left_semi").withColumn(
                    "place", row_id
                )
            )
            skewed_docs = materialize(
                skewed_docs.orderBy("doc_id", "text", "place").withColumn(
                    "place", row_id
                )
            )
        salted = salted.join(skewed_ids, join_cond, "left_anti").unionByName(
            skewed_docs
        )
    return BlockPartitioner(salted, total_bytes, block_bytes, ("doc_id", "place"))


@dataclass(frozen=True)
class CountMinSketch:
    """One shard of a count-min sketch whose estimates saturate at 2, meaning "repeated".

    Each block touches few counters, so its sketch is shuffled in sparse form: 32-bit keys, each
    mapping to one counter per row, along with their increments.
    """

    depth: int
    width: int

    def estimates(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Accumulate all entries and return the minimum counter value for each."""
        min_counts = np.full(len(keys), 2, np.uint32)
        for row in range(self.depth):
            buckets = mix64(keys + np.uint64(row << _KEY_BITS)) % np.uint64(self.width)
            counters = np.zeros(self.width, np.uint32)
            np.add.at(counters, buckets.view(np.int64), counts.astype(np.uint32))
            np.minimum(min_counts, counters[buckets.view(np.int64)], out=min_counts)
        return min_counts


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps, in execution order."""

    window: int
    shards: int
    counter: CountMinSketch

    def sketch(self, block: pa.Table) -> Columns:
        words = Words.split(block["text"])
        hashes = words.window_hashes(self.window)[words.window_starts(self.window)]
        shard_keys, counts = np.unique(
            to_shard_keys(hashes, self.shards, _KEY_BITS), return_counts=True
        )
        return build_shard_messages(
            block["block"][0].as_py(),
            shard_keys >> np.uint64(_KEY_BITS),
            keys=shard_keys.astype(np.uint32),
            counts=np.minimum(counts, 2).astype(np.uint8),
        )

    def merge(self, shard: pa.Table) -> Columns:
        keys, offsets = unpack_binary(shard["keys"], np.uint32)
        estimates = self.counter.estimates(
            keys, unpack_binary(shard["counts"], np.uint8)[0]
        )
        repeated = pack_binary(estimates > 1, offsets)
        return {"block": shard["block"], "shard": shard["shard"], "repeated": repeated}

    def suspects(self, block: pa.Table, estimates: pa.Table) -> Columns:
        """Emit the block's first occurrence of each candidate duplicate window.

        Later occurrences in the block are known duplicates. They are attached to the first message
        as a bitmap with one bit per word. The first destination shard rotates by block id.
        """
        block = _sort_block(block)
        words = Words.split(block["text"])
        starts = words.window_starts(self.window)
        high = words.window_hashes(self.window)[starts]
        _, key_indices = np.unique(
            to_shard_keys(high, self.shards, _KEY_BITS), return_inverse=True
        )
        is_candidate = gather_replies(estimates, "repeated", bool)[key_indices]
        starts = starts[is_candidate]
        high = high[is_candidate]
        low = words.window_hashes(self.window, seed=1)[starts]

        block_id = block["block"][0].as_py()
        shard_ids = (low % np.uint64(self.shards)).view(np.int64)
        order = np.lexsort((low, high))
        is_first = changes(high[order], low[order])
        is_local_duplicate = np.zeros(len(words), bool)
        is_local_duplicate[starts[order[~is_first]]] = True
        first_idx = np.sort(order[is_first])
        first_idx = first_idx[
            np.argsort((shard_ids[first_idx] - block_id) % self.shards, kind="stable")
        ]
        doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        messages = build_shard_messages(
            block_id,
            shard_ids[first_idx],
            high=high[first_idx],
            low=low[first_idx],
            doc_ids=doc_ids[words.owners[starts[first_idx]]],
            places=block["place"].to_numpy()[words.owners[starts[first_idx]]],
            starts=starts[first_idx].astype(np.int32),
        )
        bitmap = np.packbits(is_local_duplicate)
        bitmap_offsets = np.arange(len(messages["shard"]) + 1).clip(max=1) * len(bitmap)
        return {**messages, "known": pack_binary(bitmap, bitmap_offsets)}

    def repeats(self, shard: pa.Table) -> Columns:
        starts, offsets = unpack_binary(shard["starts"], np.int32)
        high, low = (
            unpack_binary(shard[name], np.uint64)[0] for name in ("high", "low")
        )
        doc_ids, tie_breakers = (
            unpack_binary(shard[name], np.int64)[0] for name in ("doc_ids", "places")
        )
        order = np.lexsort((tie_breakers, doc_ids, low, high))
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~changes(high[order], low[order])
        starts = pack_binary(
            starts[is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
        )
        return {"block": shard["block"], "starts": starts, "known": shard["known"]}

    def cut(self, block: pa.Table, duplicates: pa.Table) -> Columns:
        block = _sort_block(block)
        words = Words.split(block["text"])
        local_starts = np.flatnonzero(
            np.unpackbits(unpack_binary(duplicates["known"], np.uint8)[0])
        )
        starts = np.concatenate(
            [local_starts, unpack_binary(duplicates["starts"], np.int32)[0]]
        )
        remove_mask = coverage_mask(starts, self.window, len(words))

        run_bounds = np.append(
            np.flatnonzero(changes(remove_mask, words.owners)), len(words)
        )
        is_removed_run = remove_mask[run_bounds[:-1]]
        first = run_bounds[:-1][is_removed_run]
        end = run_bounds[1:][is_removed_run]
        doc_indices = words.owners[first]
        spans = {
            "first_word": first - words.offsets[doc_indices],
            "n_words": end - first,
        }
        return {
            **{name: block[name] for name in block.column_names},
            "text": _remove_word_spans(block["text"], words, first, end),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owners[remove_mask], minlength=len(block)),
            "removed": to_struct_list_array(doc_indices, len(block), **spans),
        }


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in ("doc_id", "place", "text")])


def _remove_word_spans(
    texts: pa.ChunkedArray, words: Words, first: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Remove word spans with their trailing whitespace, or leading whitespace at a text's end."""
    doc_indices = words.owners[first]
    is_tail = end == words.offsets[doc_indices + 1]
    trim_leading = is_tail & (first > words.offsets[doc_indices])
    byte_start = np.where(trim_leading, words.ends[first - 1], words.starts[first])
    byte_end = np.where(
        is_tail, words.ends[end - 1], words.starts[np.minimum(end, len(words) - 1)]
    )
    data, bounds = get_byte_buffers(texts)
    removed_bytes = np.bincount(doc_indices, byte_end - byte_start, len(texts)).astype(
        np.int64
    )
    remaining = pack_binary(
        np.delete(data, ranges(byte_start, byte_end - byte_start)),
        bounds - lengths_to_offsets(removed_bytes),
    )
    return null_unless(texts.is_valid(), remaining.view(pa.string()))
