import re
from collections import Counter

import numpy as np

from ratewake.llm.quality import LineRules, clean_lines
from ratewake.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_sample_data_dir

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_corpus_matches_reference_counts_and_quality_labels(spark):
    actual = collect_by_id(line_quality(spark, get_sample_data_dir("sf0.01")))
    for row in sample_rows("documents"):
        assert tuple(
            actual[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == compute_base_counts(row["text"])
    labeled_rows = [
        (actual[row["doc_id"]], row["quality"]) for row in sample_rows("labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labeled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for row, is_good in labeled_rows if not is_good]) < 0.2


def test_each_rule_removes_matching_line(spark):
    valid_lines = [" ".join(generate_words(n, 60)) + "." for n in range(3)] + [
        "",
        "A sentence. And a tail",
    ]
    invalid_lines = {
        "navigation": "Home | News | Sport | Contact.",
        "symbols": "win$$$ big### now%%%.",
        "shouting": "BUY!! THIS!! NOW!!",
        "stutter": "buy buy buy buy now.",
        "boilerplate": "This site uses cookies.",
        "punctuation": "Related stories",
        "duplicate": valid_lines[-1],
    }
    row = clean_lines(
        documents(spark, ["\n".join([*valid_lines, *invalid_lines.values()])])
    ).first()
    assert row.text == "\n".join(valid_lines) and row.kept
    assert row.removed_lines.asDict() == dict.fromkeys(invalid_lines, 1)
    assert (
        row.lost_share
        == len("".join("".join(invalid_lines.values()).split())) / row.word_chars
    )


def test_boilerplate_rule_drops_long_notices_and_keeps_incidental_mentions(spark):
    # These notices are synthetic test data.
    notices = [
        "To give you the best possible experience, this website uses cookies that remember what you"
        " chose on earlier visits, help us count our readers and let our partners show you offers"
        " that may be of interest to you.",
        "Copyright 2020 Example Press and its licensors. The texts, pictures and recordings on"
        " these pages may not be copied, stored, sold, broadcast or passed on in any form, whether"
        " in whole or in part. All rights reserved.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt"
        " ut labore et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation"
        " ullamco laboris nisi ut aliquip ex ea commodo consequat. Duis aute irure dolor in"
        " reprehenderit in voluptate velit esse cillum dolore eu fugiat nulla pariatur. Excepteur"
        " sint occaecat cupidatat non proident, sunt in culpa qui officia deserunt mollit anim id"
        " est laborum.",
        " ".join([*generate_words(1, 40), "privacy policy and terms of use."]),
    ]
    notices.append(" ".join(notices * 10))
    mentions = [
        " ".join([*generate_words(2, 40), "privacy policy."]),
        " ".join([*generate_words(3, 40), "lorem ipsum."]),
        " ".join([*generate_words(4, 300), "All rights reserved."]),
    ]
    actual = collect_by_id(clean_lines(documents(spark, notices + mentions)))
    filter_results = [
        (actual[n].removed_lines.boilerplate, actual[n].kept)
        for n in range(len(actual))
    ]
    assert filter_results == [(1, False)] * len(notices) + [(0, True)] * len(mentions)


def test_thresholds_are_inclusive(spark):
    repeated_words = generate_words(1, 9)
    texts = [
        "a b c.\nMenu",
        "a b c.\nMenus",
        "a b.",
        repeated_words + generate_words(2, 41) + repeated_words + ["end."],
        repeated_words + generate_words(2, 40) + repeated_words + ["end."],
    ]
    actual = collect_by_id(
        clean_lines(documents(spark, texts), LineRules(max_loss=0.5, min_words=3))
    )
    assert [actual[n].kept for n in range(5)] == [True, False, False, True, False]
    assert [actual[n].base_failed for n in range(5)] == [
        False,
        False,
        True,
        False,
        True,
    ]


def test_clean_lines_handles_edge_cases(spark):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS + ["a\r\na\na\n \n \n"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    actual = collect_by_id(clean_lines(docs_df, keep=docs_df.columns))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in BASE_COLUMNS
        ) == compute_base_counts(text)
    assert (actual[0].text, actual[0].kept, actual[2].text) == (None, False, texts[2])
    assert clean_lines(docs_df.limit(0)).count() == 0
