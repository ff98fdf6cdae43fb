import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.llm.arrays import mix64
from ratewake.llm.blocks import BlockPartitioner
from ratewake.llm.bloom import BloomFilter
from ratewake.llm.components import connected_components
from ratewake.llm.frames import slice_batches, workspace
from ratewake.llm.weighted_sets import find_component_roots
from ratewake.llm.words import Words
from ratewake.sources.folders import Folder
from ratewake.sources.scratch import get_shared_root
from tests.llm.corpus import documents, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é漢 \n\t\xa0", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(0, 2), st.integers(1, 5))
def test_word_window_hashes_match_iff_windows_are_equal(texts, offset, width):
    words = Words.split(pa.array(texts, pa.string())[offset:])
    expected = [words_of(text) for text in texts[offset:]]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == sum(expected, [])
    windows = [
        tuple(doc_words[i : i + width])
        for doc_words in expected
        for i in range(len(doc_words) - width + 1)
    ]
    hashes = words.window_hashes(width)[words.window_starts(width)].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slice_batches_bounds_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (3, 3, 50, 0, 3, 3, 3, 3)] + [None]}
    )
    parts = [
        part["text"].to_pylist()
        for part in slice_batches([batch, batch[:0]], "text", 8)
    ]
    assert sum(parts, []) == batch["text"].to_pylist()
    assert all(len("".join(part[:-1])) <= 8 for part in parts)


def test_block_size_grows_within_bounds_to_maintain_bytes_per_shard(spark):
    docs_df = documents(spark, [])
    small, large, huge = (
        BlockPartitioner(docs_df, size, None) for size in (10**9, 10**13, 10**15)
    )
    assert (small.block_bytes, huge.block_bytes) == (2 << 20, 32 << 20)
    assert 150 < large.block_bytes / large.shards < 170
    assert (
        BlockPartitioner(docs_df, None, None).count == 1
        and BlockPartitioner(docs_df, 10**13, 10**6).count == 10**7
    )


def test_bloom_filter_finds_all_keys_with_few_false_positives(spark):
    hashes = mix64(np.arange(1, 100_001, dtype=np.uint64))
    keys_df = spark.createDataFrame(
        [(key,) for key in hashes[:500].view(np.int64).tolist()], "k long"
    )
    matched_indices = BloomFilter.of(keys_df).find(hashes)
    assert (
        matched_indices[:500].tolist() == list(range(500))
        and len(matched_indices) < 505
    )


def test_connected_components_of_shuffled_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = list(zip(path, path[1:])) + [(7, 7)]
    edges += [(rng.randrange(40, 200), rng.randrange(40, 200)) for _ in range(90)]
    expected = list(range(200))
    for _ in expected:
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert find_component_roots(200, *np.array(edges).T).tolist() == expected

    scratch_root = Folder(spark, get_shared_root(spark))
    entries_before = scratch_root.names()
    with workspace(spark) as store:
        edges_df = spark.createDataFrame(edges, "a long, b long")
        components = connected_components(edges_df, store).collect()
    assert dict(components) == {
        node: root for node, root in enumerate(expected) if node != root
    }
    assert scratch_root.names() == entries_before
