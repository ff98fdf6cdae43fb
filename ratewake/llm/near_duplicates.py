"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

1. Deduplicate identical texts, keeping the smallest document id.
2. Compute each shingle's document frequency over the distinct texts (see ``blocks``). Prune texts
   with more than ``1 - threshold`` of their weight in unshared shingles, since they cannot reach
   the threshold with any other text.
3. Compute signatures for the rest by consistent weighted sampling, and hash each band to a bucket.
4. Compare each text with its hub, the text with the highest fraction of shared weight in any of
   its buckets. This resolves a tight cluster of any size with one comparison per member.
5. Compare texts that are still unconnected with their whole bucket, in tiles of bounded size that
   return only spanning edges. No candidate is dropped.
6. Take the connected components of the verified edges as the duplicate classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ratewake.llm.arrays import mix64, lengths_to_offsets, pack_binary, unpack_binary
from ratewake.llm.blocks import (
    BlockPartitioner,
    to_shard_keys,
    gather_replies,
    build_shard_messages,
    estimate_row_bytes,
)
from ratewake.llm.components import connected_components
from ratewake.llm.frames import (
    Columns,
    OutputSchema,
    Store,
    broadcast_if_small,
    quoted_col,
    anti_join_ids,
    workspace,
)
from ratewake.llm.weighted_sets import (
    InverseDocumentFrequency,
    WeightedSets,
    weighted_minhash,
    shingles,
    find_component_roots,
)
from ratewake.operators.rows import aggregate_by, union_all
from ratewake.sources.scratch import materialize

_KEY_BITS = 40
_ROUNDING_TOLERANCE = 1e-9
# Each text counts as at least this many shingles when sizing tiles, which also caps texts per tile.
_MIN_ROW_BYTES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity, LSH and task sizing settings for near-duplicate detection.

    A shingle's weight is its count times its smoothed IDF raised to ``idf_power``. Near duplicates
    inflate the frequency of their own shingles, so a power of 1 would make the largest clusters
    look least similar. The square root keeps them together while still downweighting boilerplate.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``,
    which is 0.04% at 0.8 and far lower above that. ``block_bytes`` and ``tile_shingles`` only
    affect task size; by default ``block_bytes`` is derived from the corpus size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 20
    rows: int = 5
    block_bytes: int | None = None
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each input row.

    A class is a connected component of the near-duplicate graph. Its id is its smallest document
    id, and all other members are marked as duplicates. Matching ignores case and whitespace.

    Identical texts, including empty ones, always share a class. A null text forms its own class.
    Rows with a null id are excluded from matching and get a null class. Rows that share an id are
    treated as one document with multiple texts. Other columns are ignored, and empty input
    produces empty output.
    """
    duplicates = broadcast_if_small(
        _find_duplicates(docs, similarity, id_col, text_col)
    )
    ids = docs.select(quoted_col(id_col).cast("long").alias("doc_id"))
    return ids.join(duplicates, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        col("class_id").isNotNull().alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each class from ``near_duplicate_classes``.

    All columns are preserved. Rows with a null id are kept, and rows that share an id are kept or
    dropped together.
    """
    duplicates = _find_duplicates(docs, similarity, id_col, text_col)
    return anti_join_ids(docs, id_col, duplicates.select("doc_id"))


def _find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Materialize ``doc_id`` and ``class_id`` for all but the smallest id in each class."""
    docs = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(text_col).alias("text"),
    )
    docs = docs.dropna().withColumn("row", xxhash64("doc_id", "text"))
    with workspace(docs.sparkSession) as store:
        copies, repeated, num_distinct_texts, total_bytes = _find_exact_duplicates(
            docs, store
        )
        idf = InverseDocumentFrequency(num_distinct_texts, similarity.idf_power)
        blocks = BlockPartitioner(
            _deduplicate_rows(docs, repeated, store),
            total_bytes,
            similarity.block_bytes,
            ["row"],
        )
        signatures = store(_compute_signatures(blocks, copies, similarity, idf))
        verifier = _CandidateVerifier(signatures, similarity, idf, store)
        members = signatures.select(
            "row", "room", "shared", explode("buckets").alias("bucket")
        )
        hub_assignments = verifier.compare_with_hubs(members)
        hub_links = hub_assignments.filter("linked").select("row", "hub")
        bucket_links = verifier.compare_the_rest(members, hub_assignments)
        links = copies.drop("row").union(
            _to_document_links(hub_links.union(bucket_links), signatures, store)
        )
        return materialize(
            connected_components(links, store).toDF("doc_id", "class_id")
        )


def _find_exact_duplicates(
    docs: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame, int, int]:
    """Find identical texts by SHA-256 digest.

    Returns the duplicates with their canonical id in ``first``, the hashes of repeated (id, text)
    rows, the number of distinct texts, and the estimated size of all rows in bytes.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = store(
        docs.select("doc_id", "row", digest, estimate_row_bytes().alias("bytes"))
    )
    texts = store(
        aggregate_by(digests, ["digest", "bytes"], first="min(doc_id)", n="count(*)")
    )
    copies = digests.join(broadcast_if_small(texts.filter("n > 1")), "digest")
    copies = store(copies.groupBy("doc_id", "first", "row").count())
    duplicates = copies.filter("doc_id != first").drop("count")
    repeated = copies.filter("count > 1").select("row")
    return (
        duplicates,
        repeated,
        *texts.agg(F.count("*"), expr("sum(bytes * n)")).first(),
    )


def _deduplicate_rows(docs: DataFrame, repeated: DataFrame, store: Store) -> DataFrame:
    """Deduplicate rows with the same id and text, which would otherwise skew a single block."""
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    deduplicated = store(docs.join(repeated, "row", "left_semi").distinct())
    return docs.join(repeated, "row", "left_anti").unionByName(deduplicated)


def _to_document_links(
    links: DataFrame, signatures: DataFrame, store: Store
) -> DataFrame:
    """Map edges between row hashes to edges between document ids."""
    links = store(links.toDF("row", "other"))
    ids = broadcast_if_small(signatures.select("row", "doc_id"))
    return (
        links.join(ids, "row")
        .join(ids.toDF("other", "to"), "other")
        .select("doc_id", "to")
    )


def _compute_signatures(
    blocks: BlockPartitioner,
    copies: DataFrame,
    similarity: SimilarityConfig,
    idf: InverseDocumentFrequency,
) -> DataFrame:
    """Compute shingles and LSH buckets for the distinct texts that could have a near duplicate."""
    steps = _SignatureSteps(similarity, blocks.shards, idf)
    count_schema = OutputSchema(
        "block int, shard int, high binary, low binary, texts binary"
    )
    frequency_schema = OutputSchema("block int, shard int, texts binary")
    signature_schema = OutputSchema(
        "doc_id long, row long, total double, shared double, room long, buckets array<long>, "
        "keys binary, counts binary, frequencies binary"
    )
    excluded_rows = blocks.addressed(copies).select("block", "row")
    counts = blocks.each_block(steps.count, count_schema, excluded_rows)
    frequencies = blocks.each_shard(steps.add_up, frequency_schema, counts)
    return blocks.each_block(
        steps.sign, signature_schema, union_all([frequencies, excluded_rows])
    )


@dataclass(frozen=True)
class _SignatureSteps:
    """Per-block and per-shard steps of the signature job, in execution order."""

    similarity: SimilarityConfig
    shards: int
    idf: InverseDocumentFrequency

    def _term_counts(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return distinct shingle keys, then text indices, key indices and counts sorted by text."""
        text_idx, hashes = shingles(block["text"], self.similarity.shingle_words)
        keys, key_idx = np.unique(
            to_shard_keys(hashes, self.shards, _KEY_BITS), return_inverse=True
        )
        pairs, counts = np.unique(text_idx << 32 | key_idx, return_counts=True)
        return keys, pairs >> 32, pairs & 0xFFFFFFFF, counts

    def count(self, block: pa.Table, messages: pa.Table) -> Columns:
        keys, _, key_idx, _ = self._term_counts(_drop_exact_duplicates(block, messages))
        return build_shard_messages(
            block["block"][0].as_py(),
            keys >> np.uint64(_KEY_BITS),
            high=(keys >> np.uint64(32)).astype(np.uint8),
            low=keys.astype(np.uint32),
            texts=np.bincount(key_idx).astype(np.uint32),
        )

    def add_up(self, shard: pa.Table) -> Columns:
        partial_counts, offsets = unpack_binary(shard["texts"], np.uint32)
        high = unpack_binary(shard["high"], np.uint8)[0]
        low = unpack_binary(shard["low"], np.uint32)[0]
        _, key_idx = np.unique(high.astype(np.int64) << 32 | low, return_inverse=True)
        totals = np.bincount(key_idx, partial_counts).astype(np.float32)[key_idx]
        return {
            "block": shard["block"],
            "shard": shard["shard"],
            "texts": pack_binary(totals, offsets),
        }

    def sign(self, block: pa.Table, messages: pa.Table) -> Columns:
        block = _drop_exact_duplicates(block, messages)
        keys, text_idx, key_idx, counts = self._term_counts(block)
        frequencies = gather_replies(messages, "texts", np.float32)[key_idx]
        weights = counts * self.idf(frequencies)
        totals = np.bincount(text_idx, weights, len(block))
        shared_ratio = np.bincount(
            text_idx, weights * (frequencies > 1), len(block)
        ) / totals.clip(min=1)
        is_candidate = shared_ratio >= self.similarity.threshold - _ROUNDING_TOLERANCE

        def get_offsets(mask: np.ndarray) -> np.ndarray:
            return lengths_to_offsets(
                np.bincount(text_idx[mask], minlength=len(block))[is_candidate]
            )

        bands = self.similarity.bands
        rows = self.similarity.rows
        candidate_mask = is_candidate[text_idx]
        candidate_keys = keys[key_idx[candidate_mask]]
        samples = weighted_minhash(
            candidate_keys,
            weights[candidate_mask],
            get_offsets(candidate_mask),
            bands * rows,
        )
        buckets = mix64(samples.reshape(-1, bands, rows).sum(axis=2)).view(np.int64)
        shared_mask = candidate_mask & (frequencies > 1)
        return {
            "doc_id": block["doc_id"].filter(is_candidate),
            "row": block["row"].filter(is_candidate),
            "total": totals[is_candidate],
            "shared": shared_ratio[is_candidate],
            "room": np.diff(get_offsets(shared_mask)).clip(min=_MIN_ROW_BYTES),
            "buckets": list(buckets),
            "keys": pack_binary(keys[key_idx[shared_mask]], get_offsets(shared_mask)),
            "counts": pack_binary(
                counts[shared_mask].astype(np.int32), get_offsets(shared_mask)
            ),
            "frequencies": pack_binary(
                frequencies[shared_mask], get_offsets(shared_mask)
            ),
        }


def _drop_exact_duplicates(block: pa.Table, messages: pa.Table) -> pa.Table:
    row_hashes, first_idx = np.unique(block["row"].to_numpy(), return_index=True)
    return block.take(
        first_idx[~np.isin(row_hashes, messages["row"].drop_null().to_numpy())]
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verify LSH candidates by exact weighted Jaccard similarity and emit edges for the matches.

    Both sides of each bucket join are materialized so that Spark can split skewed buckets. Texts
    are keyed by their ``row`` hash, so texts that share a document id need not be in the same tile.
    """

    signed: DataFrame
    similarity: SimilarityConfig
    idf: InverseDocumentFrequency
    store: Store

    def compare_with_hubs(self, members: DataFrame) -> DataFrame:
        """Assign each text a ``hub`` and set ``linked`` if it matches the hub or is the hub."""
        rank = struct(-col("shared"), xxhash64("row"), "row")
        hubs = members.groupBy("bucket").agg(
            F.min(rank).alias("best"), F.count("*").alias("n")
        )
        hubs = self.store(hubs.filter("n > 1"))
        hub_assignments = self.store(
            members.join(hubs, "bucket")
            .groupBy("row")
            .agg(F.min("best")["row"].alias("hub"), F.max("room").alias("room"))
        )
        candidates = self._tiled(hub_assignments.filter("row != hub"), "hub")
        tile_assignments = candidates.select(
            "tile", "row", lit(False).alias("left")
        ).union(candidates.select("tile", "hub", lit(True)).distinct())
        matches = self._links(tile_assignments).select("row", lit(True).alias("close"))
        is_linked = coalesce("close", col("row") == col("hub")).alias("linked")
        results = hub_assignments.join(matches, "row", "left")
        return self.store(results.select(*hub_assignments.columns, is_linked))

    def compare_the_rest(
        self, members: DataFrame, hub_assignments: DataFrame
    ) -> DataFrame:
        """Find edges between texts that share a bucket but are not linked to the same hub."""
        tiled = self._tiled(hub_assignments, "hub", "linked").select(
            "row", "tile", when(col("linked"), col("hub")).alias("group")
        )
        tiled_members = members.select("row", "bucket").join(tiled, "row")
        tiled_members = self.store(
            tiled_members.withColumn("group", coalesce("group", "row"))
        )
        group_bounds = F.min("group").alias("least"), F.max("group").alias("most")
        unresolved = (
            tiled_members.groupBy("bucket").agg(*group_bounds).filter("least != most")
        )
        tiled_members = self.store(
            tiled_members.join(self.store(unresolved.select("bucket")), "bucket")
        )
        bucket_tiles = tiled_members.groupBy("bucket", col("tile").alias("other")).agg(
            *group_bounds
        )
        comparisons = tiled_members.join(self.store(bucket_tiles), "bucket").filter(
            (col("group") != col("least")) | (col("group") != col("most"))
        )
        tile_assignments = comparisons.select(
            xxhash64(least("tile", "other"), greatest("tile", "other")).alias("tile"),
            "row",
            (col("tile") <= col("other")).alias("left"),
        )
        return self._links(tile_assignments.distinct())

    def _tiled(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Add a salted ``tile`` column that splits each key's texts into groups of bounded size."""
        num_salts = ceil(F.sum("room") / self.similarity.tile_shingles).alias("parts")
        hot_keys = broadcast_if_small(
            self.store(texts.groupBy(*keys).agg(num_salts).filter("parts > 1"))
        )
        salt = pmod(xxhash64("row"), coalesce("parts", lit(1)))
        return texts.join(hot_keys, list(keys), "left").withColumn(
            "tile", xxhash64(*keys, salt)
        )

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        """Compare each tile's left side with its right, or with itself if the right is empty."""
        schema = OutputSchema("row long, to long")
        idf = self.idf
        threshold = self.similarity.threshold
        vectors = self.signed.select("row", "total", "keys", "counts", "frequencies")
        return (
            tile_assignments.join(vectors, "row")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: schema.table(_span(tile, idf, threshold)), schema.spark
            )
        )


def _span(tile: pa.Table, idf: InverseDocumentFrequency, threshold: float) -> Columns:
    """Return a forest connecting all similar pairs in the tile, emitting at most one edge per text."""

    def to_weighted_sets(rows: pa.Table) -> WeightedSets:
        keys, offsets = unpack_binary(rows["keys"], np.uint64)
        weights = idf(unpack_binary(rows["frequencies"], np.float32)[0])
        counts = unpack_binary(rows["counts"], np.int32)[0]
        return WeightedSets(keys, counts, weights, offsets, rows["total"].to_numpy())

    tile = tile.sort_by([("left", "descending"), ("row", "ascending")])
    num_left = pc.sum(tile["left"]).as_py()
    right_start = num_left % len(tile)
    similarities = to_weighted_sets(tile[:num_left]).similarities(
        to_weighted_sets(tile[right_start:])
    )
    left, right = np.nonzero(similarities >= threshold - _ROUNDING_TOLERANCE)
    ids = tile["row"].to_numpy()
    root_ids = ids[find_component_roots(len(ids), left, right + right_start)]
    return {"row": ids[ids != root_ids], "to": root_ids[ids != root_ids]}
