import hashlib
from collections import Counter

import numpy as np
import pytest

from ratewake.llm.queries import repeated_passages
from ratewake.llm.substrings import CountMinSketch, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    sample_rows,
    spy_on_block_sizes,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, get_sample_data_dir


def brute_force_deduplicate(texts: list, window: int = 20) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def test_sample_corpus_matches_brute_force_and_shuffles_texts_once(spark):
    rows = sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
    result_df = repeated_passages(spark, get_sample_data_dir("sf0.01"))
    actual = collect_by_id(result_df)
    for row, expected_words in zip(
        rows, brute_force_deduplicate([row["text"] for row in rows])
    ):
        n_words = len(words_of(row["text"]))
        digest = hashlib.sha256(" ".join(expected_words).encode())
        assert tuple(actual[row["doc_id"]])[1:] == (
            n_words,
            n_words - len(expected_words),
            digest.hexdigest(),
        )
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize("sketch_width", [8, 1 << 20])
def test_result_is_independent_of_sketch_width_and_block_size(spark, sketch_width):
    shared = generate_words(1, 60)
    texts = [
        " ".join(generate_words(n, 30) + shared[n % 7 : 21 + n] + generate_words(-n, n))
        for n in range(2, 40)
    ]
    texts += EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(documents(spark, texts))
    actual = collect_by_id(
        remove_repeated_passages(docs_df, sketch_width=sketch_width, block_bytes=20_000)
    )
    assert [
        words_of(actual[n].text) for n in range(len(texts))
    ] == brute_force_deduplicate(texts)
    assert all(
        actual[n].text == text
        for n, text in enumerate(texts)
        if not actual[n].n_removed
    )


def test_whitespace_removed_spans_and_passthrough_columns(spark):
    texts = ["a b c d", "x\na b c\ty  z\n", " q b c d\n", "a b", "a b c"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    actual = collect_by_id(
        remove_repeated_passages(docs_df, window=3, keep=["block", "n_words"])
    )
    assert [actual[n].text for n in range(5)] == [
        "a b c d",
        "x\ny  z\n",
        " q\n",
        "a b",
        "",
    ]
    assert [tuple(span) for span in actual[1].removed] == [(1, 3)]
    assert (actual[1].block, actual[1].n_words) == ("mine", 6)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, [(None, "a b c"), (5, "a b c"), (5, "a b c")])
    rows = remove_repeated_passages(docs_df, window=3).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        [(5, "a b c"), (5, ""), (None, "")]
    )
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_skewed_ids_are_distributed_across_blocks_in_order(spark, monkeypatch):
    texts = [
        " ".join(generate_words(n, 9) + generate_words(1000 + n % 7, 25))
        for n in range(450)
    ]
    rows = [((5, None, n)[n % 3], text) for n, text in enumerate(texts)]
    rows += [(9, " ".join(generate_words(2000, 34)))] * 150 + [(5, None), (2, texts[9])]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    block_sizes = spy_on_block_sizes(monkeypatch)
    actual = remove_repeated_passages(
        documents(spark, rows), block_bytes=8_000
    ).collect()
    deduplicated = brute_force_deduplicate([text for _, text in rows])
    expected = Counter(
        (doc_id, *words) for (doc_id, _), words in zip(rows, deduplicated)
    )
    assert Counter((row.doc_id, *words_of(row.text)) for row in actual) == expected
    assert max(block_sizes) < 60


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.random.default_rng(0).integers(1 << 32, size=20_000).astype(np.uint32)
    keys[:500] = keys[500:1000]
    estimates = CountMinSketch(3, 1 << 17).estimates(keys, np.ones(len(keys), np.uint8))
    assert (estimates[:1000] == 2).all() and (estimates[1000:] == 1).mean() > 0.99
