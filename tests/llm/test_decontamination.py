import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.llm.alignment import GAP, MATCH, MISMATCH, align
from ratewake.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from ratewake.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_every_nth_word,
    generate_words,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

WORDS_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = {}
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if a == b else MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            scores[i, j] = max(0, diagonal_score, gap_score)
    return max(scores.values(), default=0)


def benchmark(spark, texts: list):
    return documents(spark, texts).toDF("item_id", "text")


@settings(deadline=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_alignment_matches_full_matrix_reference(item, passage):
    alignment = align(np.array(item), np.array(passage))
    expected = reference_alignment_score(item, passage)
    assert (alignment.score if alignment else 0) == expected
    assert (
        not alignment
        or reference_alignment_score(item, passage[alignment.first : alignment.end])
        == expected
    )


def test_alignment_ties_resolve_to_first_match_regardless_of_item_length():
    passage = np.array([3, 4, 9, 9, 9, 9, 1, 2])
    for filler_length in (1, 50):
        assert align(np.array([1, 2, *[8] * filler_length, 3, 4]), passage) == (4, 0, 2)


def test_distinguishes_long_item_excerpt_from_spurious_seed_matches(spark):
    item = generate_words(1, 20_000)
    texts = [
        generate_words(n, 100)
        + item[300 * n : 300 * n + 4]
        + generate_words(99 + n, 100)
        for n in range(2, 60)
    ]
    docs_df = documents(spark, [generate_words(0, 30) + item[15_000:15_040], *texts])
    matches = find_benchmark_passages(docs_df, benchmark(spark, [item])).collect()
    assert [tuple(row) for row in matches] == [(0, 0, 80, 0.002, 30, 40)]


def test_detects_verbatim_edited_and_partial_copies_but_not_chance_overlaps(spark):
    item = generate_words(1, 40)
    long_item = generate_words(2, 300)
    prefix = generate_words(3, 100)
    suffix = generate_words(4, 100)
    copies = [
        item,
        [f"“{word.upper()},”" for word in item],
        replace_every_nth_word(item, 4),
        item[:10] + generate_words(5, 6) + item[10:25] + item[30:],
        long_item[100:113],
        long_item[100:112],
        item[:5],
        item[::-1],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [prefix + copy + suffix for copy in copies] + EDGE_CASE_TEXTS)
    )
    benchmark_df = benchmark(
        spark, [item, long_item, (0, item), (7, None), (8, ""), (9, "two words")]
    )
    matches = collect_by_id(
        find_benchmark_passages(docs_df, with_conflicting_columns(benchmark_df))
    )
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 1,
    }
    assert tuple(matches[0])[2:] == tuple(matches[1])[2:] == (80, 1.0, 100, 40)
    assert [matches[n].score for n in (2, 3)] == [
        reference_alignment_score(item, copies[n]) for n in (2, 3)
    ]


def test_detects_item_present_in_most_documents(spark):
    item = generate_words(1, 15)
    rows = [(n, generate_words(n, 5) + item) for n in range(2, 200)] + [
        (None, item),
        (1, "clean"),
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark, [item]))
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1, 1]


def test_empty_tables(spark):
    docs_df = documents(spark, [generate_words(1, 30)])
    benchmark_df = benchmark(spark, [generate_words(1, 30)])
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0
    assert tuple(flag_contaminated(docs_df, benchmark_df.limit(0)).first()) == (
        0,
        False,
        0,
        None,
        0.0,
    )


def test_flags_sample_documents_sharing_long_ngrams_with_benchmark(spark):
    def extract_ngrams(text: str, size: int) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    def find_overlapping_doc_ids(size: int) -> set:
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], size) for item in sample_rows("benchmark"))
        )
        return {
            row["doc_id"]
            for row in docs
            if extract_ngrams(row["text"], size) & benchmark_ngrams
        }

    docs = sample_rows("documents")
    results = collect_by_id(
        benchmark_contamination(spark, get_sample_data_dir("sf0.01"))
    )
    assert len(results) == len(docs) and find_overlapping_doc_ids(13)
    assert (
        find_overlapping_doc_ids(13)
        <= {doc_id for doc_id, row in results.items() if row.contaminated}
        <= find_overlapping_doc_ids(6)
    )
