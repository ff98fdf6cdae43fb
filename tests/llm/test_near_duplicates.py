import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ratewake.llm import near_duplicates
from ratewake.llm.arrays import mix64, lengths_to_offsets
from ratewake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from ratewake.llm.queries import duplicate_classes
from ratewake.llm.weighted_sets import WeightedSets, weighted_minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_every_nth_word,
    generate_words,
    sample_rows,
    spy_on_block_sizes,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_sample_data_dir


def jaccard(a: dict, b: dict) -> float:
    intersection = sum(min(weight, b[key]) for key, weight in a.items() if key in b)
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    """Map document IDs to cluster IDs by comparing all pairs of distinct texts that share a shingle."""
    first_id_by_text = {}
    clusters = {
        n: n if t is None else first_id_by_text.setdefault(t, n)
        for n, t in sorted(texts.items())
    }
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text, doc_id in first_id_by_text.items():
        words = words_of(text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    idf = {
        s: 1 + math.log((1 + len(first_id_by_text)) / (1 + len(doc_ids)))
        for s, doc_ids in inverted_index.items()
    }
    weighted_sets = {
        n: {s: tf * idf[s] ** 0.5 for s, tf in counts.items()}
        for n, counts in shingle_counts.items()
    }
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        if (
            clusters[a] != clusters[b]
            and jaccard(weighted_sets[a], weighted_sets[b]) >= 0.8
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                n: min_id if cluster_id == max_id else cluster_id
                for n, cluster_id in clusters.items()
            }
    return clusters


def test_sample_corpus_clusters_match_brute_force(spark):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    )
    rows = duplicate_classes(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)


def test_finds_transitive_and_borderline_matches_across_tiles(spark):
    rng = random.Random(0)
    base_words = generate_words(1, 300)
    chain_words = generate_words(2, 700)
    variants = [
        replace_every_nth_word(base_words, rng.randint(45, 300), start)
        for start in range(120)
    ]
    chain = [chain_words[start : start + 300] for start in range(0, 400, 20)]
    texts = (
        [" ".join(words) for words in variants + chain]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    texts += [" ".join(base_words)] * 40 + ["Two  WORDS", "words two"]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert len({expected[texts.index(" ".join(words))] for words in chain}) == 1
    assert len({expected[texts.index(" ".join(words))] for words in variants}) > 1
    small_task_config = SimilarityConfig(block_bytes=40_000, tile_shingles=6_000)
    actual = near_duplicate_classes(
        with_conflicting_columns(documents(spark, texts)), small_task_config
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (2, "other text"), (5, "OTHER text")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        None: 2,
        1: 2,
        3: 1,
        4: 1,
    }
    assert near_duplicate_classes(docs_df.limit(0)).count() == 0


def test_skewed_ids_are_distributed_across_blocks_and_tiles(spark, monkeypatch):
    original_span = near_duplicates._span

    def span_with_size_limit(tile, *args):
        if len(tile) >= 60:
            raise MemoryError(f"a tile of {len(tile)} texts")
        return original_span(tile, *args)

    rows = [(5, generate_words(n, 100)) for n in range(150)] + [
        (6, generate_words(999, 100))
    ] * 150
    rows += [(10 + n, [*generate_words(n, 100), "more"]) for n in range(160)] + [
        (7, generate_words(999, 99))
    ]
    monkeypatch.setattr(near_duplicates, "_span", span_with_size_limit)
    block_sizes = spy_on_block_sizes(monkeypatch)
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=20_000)
    ).collect()
    expected = {5: 5, 6: 6, 7: 6} | {
        10 + n: 5 if n < 150 else 10 + n for n in range(160)
    }
    assert (
        len(actual) == len(rows)
        and {row.doc_id: row.class_id for row in actual} == expected
    )
    assert max(block_sizes) < 60


@pytest.mark.parametrize("stretch", [1.0, 1.3, 4.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(stretch):
    rng = np.random.default_rng(3)
    weights = rng.gamma(1, 3, 220)
    a = dict(enumerate(weights[:200]))
    b = {key: weights[key] * (stretch if key % 2 else 1) for key in range(20, 220)}
    keys = np.array([*a, *b], np.uint64)
    values = np.array([*a.values(), *b.values()])
    signatures = weighted_minhash(keys, values, np.array([0, 200, 400]), 4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        jaccard(a, b), abs=0.025
    )


def test_similarities_are_exact_for_common_and_rare_shingles():
    rng = random.Random(4)
    shingle_counts = [
        Counter(int(rng.paretovariate(0.4)) % 5000 for _ in range(80))
        for _ in range(40)
    ]
    weighted_sets = [
        {key: tf * (1 + key % 3) for key, tf in counts.items()}
        for counts in shingle_counts
    ]
    keys = np.array([key for counts in shingle_counts for key in counts], np.uint64)
    packed = WeightedSets(
        mix64(keys),
        np.array([tf for counts in shingle_counts for tf in counts.values()]),
        1.0 + keys % 3,
        lengths_to_offsets(list(map(len, shingle_counts))),
        np.array([sum(weights.values()) for weights in weighted_sets], float),
    )
    expected = [[jaccard(a, b) for b in weighted_sets] for a in weighted_sets]
    assert np.allclose(packed.similarities(packed), expected)
