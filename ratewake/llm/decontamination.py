"""Detect benchmark items in training documents, including edited or paraphrased copies.

1. Use the corpus frequency of each benchmark word to estimate how unlikely each item n-gram is
   to occur by chance. The rare n-grams become *seeds*. Because rarity is estimated from word
   frequencies, an item that leaked into a million documents still keeps its seeds.
2. Select candidate documents with a bounded-size Bloom filter of the seeds, then join on the
   seeds to pair their passages with items. Neither side has to fit on one machine.
3. Score each pair with word-level Smith-Waterman alignment.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    percent_rank,
    posexplode,
    struct,
    xxhash64,
)

from ratewake.llm.alignment import MATCH, align
from ratewake.llm.arrays import (
    to_list_array,
    pack_binary,
    to_struct_list_array,
    unpack_binary,
)
from ratewake.llm.bloom import BloomFilter
from ratewake.llm.frames import (
    Columns,
    OutputSchema,
    Store,
    broadcast_if_small,
    map_texts,
    quoted_col,
    broadcast_model,
    slice_batches,
    anti_join_ids,
    workspace,
)
from ratewake.llm.words import Words, byte_class
from ratewake.sources.scratch import materialize

_SEPARATORS = byte_class(bytes(code for code in range(128) if not chr(code).isalnum()))
_WIDE_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_NGRAM_COLUMNS = "words binary, n_words long, grams array<struct<at: long, gram: long>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    ``similarity`` is the alignment score divided by the score of a verbatim copy; at 0.5, a third
    of the words may differ. A partial match of a long item also counts if it scores at least as
    high as ``min_words`` verbatim words. An n-gram of ``seed_words`` words is a seed if its unigram
    model probability is at most ``2 ** -seed_bits``, or if it is in the rarer half of its item.
    """

    min_similarity: float = 0.5
    min_words: int = 13
    seed_words: int = 3
    seed_bits: float = 24


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best alignment for each matching document and item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``score``, ``similarity``, and the passage span as
    ``first_word`` and ``n_words``. Words are lowercased runs of letters and digits, indexed from 0.

    Null or empty texts and items shorter than a seed never match. Rows with the same id, including
    null, are reported together under that id. Ties go to the earliest alignment. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    docs = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )
    items = items.select("item_id", "text").distinct()
    with workspace(docs.sparkSession) as store:
        items = store(_with_ngrams(items, "item_id", config.seed_words, "item"))
        seeds = store(_select_rare_seeds(items, docs, config, store))
        seed_filter = BloomFilter.of(seeds.select("gram"))
        candidates = store(
            _with_ngrams(docs, "doc_id", config.seed_words, "suspect", seed_filter)
        )

        # Seeds on nearby diagonals share one passage, padded to allow for insertions.
        item_length = col("item_words")
        band = floor((col("at") - col("item_at")) / item_length)
        begin = greatest(floor((band - 0.5) * item_length), lit(0)).alias("begin")
        end = least(ceil((band + 2.5) * item_length), "n_words").alias("end")
        candidate_pairs = (
            candidates.select("suspect", "n_words", inline("grams"))
            .join(broadcast_if_small(seeds), "gram")
            .select("suspect", "item", begin, end)
            .distinct()
        )
        passage = col("words").substr(
            8 * col("begin") + 1, 8 * (col("end") - col("begin"))
        )
        passages = (
            candidate_pairs.join(candidates, "suspect")
            .select("doc_id", "item", "begin", passage.alias("passage"))
            .join(items.select("item", "item_id", "words"), "item")
        )
        alignments = _align_passages(passages, config)
        best = F.min(
            struct(-col("score"), "first_word", "score", "similarity", "n_words")
        )
        matches = alignments.groupBy("doc_id", "item_id").agg(best.alias("best"))
        columns = (
            f"best.{name}" for name in ("score", "similarity", "first_word", "n_words")
        )
        return materialize(matches.select("doc_id", "item_id", *columns))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the closest item for each input row.

    Ties go to the smallest ``item_id``. Clean documents have a null ``item_id`` and a
    ``similarity`` of 0. Rows with the same id, including null, get the same result.
    """
    matches = find_benchmark_passages(docs, items, config, id_col, text_col)
    closest_item = F.min(struct(-col("similarity"), "item_id"))["item_id"].alias(
        "item_id"
    )
    matches = matches.groupBy(col("doc_id").alias("holder")).agg(
        count("*").alias("n_items"),
        closest_item,
        F.max("similarity").alias("similarity"),
    )
    doc_ids = docs.select(quoted_col(id_col).alias("doc_id"))
    return doc_ids.join(
        matches, col("doc_id").eqNullSafe(col("holder")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same id, including null, are kept or dropped together.
    """
    matches = find_benchmark_passages(docs, items, config, id_col, text_col)
    return anti_join_ids(docs, id_col, matches.select("doc_id"))


def _split_normalized_words(texts: pa.Array) -> Words:
    normalized = pc.utf8_lower(pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " "))
    return Words.split(normalized, _SEPARATORS)


def _with_ngrams(
    texts: DataFrame,
    id_col: str,
    ngram_size: int,
    key_col: str,
    ngram_filter: BloomFilter | None = None,
) -> DataFrame:
    """Compute word hashes, n-grams and a join key (``key_col``) for each text.

    N-grams rejected by the optional filter are dropped, as are texts left with no n-grams.
    """
    broadcast_filter = broadcast_model(texts.sparkSession, ngram_filter)

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        words = _split_normalized_words(batch["text"])
        starts = words.window_starts(ngram_size)
        ngrams = words.window_hashes(ngram_size)
        if broadcast_filter.value is not None:
            starts = starts[broadcast_filter.value.find(ngrams[starts])]
        text_indices = words.owners[starts]
        rows, inverse = np.unique(text_indices, return_inverse=True)
        positions = starts - words.offsets[text_indices]
        return {
            "row": rows,
            "words": pack_binary(words.hashes, words.offsets).take(rows),
            "n_words": words.counts[rows],
            "grams": to_struct_list_array(
                inverse, len(rows), at=positions, gram=ngrams[starts].view(np.int64)
            ),
        }

    ngrams_df = map_texts(
        texts, {"text": col("text")}, [id_col], _NGRAM_COLUMNS, extract_ngrams
    )
    return ngrams_df.withColumn(key_col, xxhash64(id_col, "words"))


def _select_rare_seeds(
    items: DataFrame, docs: DataFrame, config: OverlapConfig, store: Store
) -> DataFrame:
    def unpack_hashes(batch: pa.RecordBatch) -> Columns:
        return {"hashes": to_list_array(*unpack_binary(batch["words"], np.int64))}

    words = map_texts(
        items, {"words": col("words")}, ["item"], "hashes array<long>", unpack_hashes
    )
    words = store(words.select("item", posexplode("hashes").alias("at", "word")))
    word_counts = store(_count_words(docs, BloomFilter.of(words.select("word"))))
    total_words = word_counts.filter("word IS NULL").agg(F.sum("n")).first()[0] or 0

    bits = log2((total_words + 1) / (coalesce("n", lit(0)) + 1))
    ngram_window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(0, config.seed_words - 1)
    )
    surprisal = words.join(word_counts, "word", "left").withColumn(
        "bits", F.sum(bits).over(ngram_window)
    )
    item_words = col("n_words").alias("item_words")
    ngrams = items.select("item", item_words, inline("grams")).join(
        surprisal, ["item", "at"]
    )
    rank = percent_rank().over(Window.partitionBy("item").orderBy(desc("bits")))
    return (
        ngrams.withColumn("rank", rank)
        .filter((col("bits") >= config.seed_bits) | (col("rank") <= 0.5))
        .select("gram", "item", col("at").alias("item_at"), "item_words")
    )


def _count_words(docs: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count each corpus ``word`` that passes the filter; the null row counts all words."""
    broadcast_filter = broadcast_model(docs.sparkSession, word_filter)
    schema = OutputSchema("word long, n long")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes = _split_normalized_words(batch["text"]).hashes
            words, counts = np.unique(
                hashes[broadcast_filter.value.find(hashes)], return_counts=True
            )
            yield schema.batch({"word": words.view(np.int64), "n": counts})
            yield schema.batch({"word": [None], "n": [len(hashes)]})

    partial_counts = docs.select("text").mapInArrow(count_partition, schema.spark)
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _align_passages(passages: DataFrame, config: OverlapConfig) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Columns:
        matches = []
        for row, (passage, item) in enumerate(zip(batch["passage"], batch["item"])):
            passage, item = (
                np.frombuffer(words.as_py(), np.uint64) for words in (passage, item)
            )
            min_score = MATCH * min(config.min_similarity * len(item), config.min_words)
            if alignment := align(item, passage, min_score):
                matches.append((row, *alignment, len(item)))
        rows, scores, starts, ends, item_lengths = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        return {
            "row": rows,
            "score": scores,
            "similarity": scores / (MATCH * item_lengths),
            "first_word": batch["begin"].to_numpy()[rows] + starts,
            "n_words": ends - starts,
        }

    inputs = {"passage": col("passage"), "item": col("words"), "begin": col("begin")}
    result_schema = "score long, similarity double, first_word long, n_words long"
    return map_texts(
        passages, inputs, ["doc_id", "item_id"], result_schema, align_batch
    )
