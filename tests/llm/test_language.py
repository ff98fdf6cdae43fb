import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, when

from ratewake.llm.chain import Posterior
from ratewake.llm.language import fit_language_model, identify_languages
from ratewake.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_sample_data_dir


@pytest.fixture(scope="module")
def model(spark):
    docs_df = read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    return fit_language_model(docs_df.filter("doc_id % 2 = 0"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    emissions = rng.normal(0, 2, (14, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros((14, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        positions, paths = np.arange(start, end), list(
            product(range(3), repeat=end - start)
        )
        scores = [
            emissions[positions, list(path)].sum()
            + sum(transitions[step] for step in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, list(path)] += probability
            for step in pairwise(path):
                transition_counts[step] += probability
    posterior = Posterior(emissions, lengths, transitions)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.expected_transitions(), transition_counts)


def test_identifies_language_of_held_out_documents(spark):
    predictions = collect_by_id(
        document_languages(spark, get_sample_data_dir("sf0.01"))
    )
    rows = sample_rows("documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        r["doc_id"] for r in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_labels_words_in_code_switched_texts(spark, model):
    held_out = [
        row
        for row in sample_rows("documents")
        if row["doc_id"] % 2 and row["n_chars"] > 900
    ]
    mixed_docs = [
        [
            (word, row["lang"])
            for row in held_out[i : i + 5]
            for word in words_of(row["text"])[30:42]
        ]
        for i in range(0, 200, 5)
    ]
    docs_df = documents(spark, [[word for word, _ in doc] for doc in mixed_docs])
    predictions = collect_by_id(identify_languages(docs_df, model))
    is_correct = []
    for doc_id, doc in enumerate(mixed_docs):
        labels = [
            span.lang for span in predictions[doc_id].spans for _ in range(span.n_words)
        ]
        is_correct += [
            label == lang for label, (_, lang) in zip(labels, doc, strict=True)
        ]
    assert np.mean(is_correct) > 0.95
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_unseen_script_has_low_familiarity(spark, model):
    held_out_text = next(
        row["text"] for row in sample_rows("documents") if row["doc_id"] % 2
    )
    predictions = collect_by_id(
        identify_languages(
            documents(spark, [held_out_text, "слова на другом языке"]), model
        )
    )
    assert predictions[0].familiarity > 0.95 and predictions[1].familiarity < 0.4


def test_handles_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS)
    )
    predictions = collect_by_id(
        identify_languages(docs_df, model, keep=docs_df.columns)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        row = predictions[doc_id]
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert (
            0.25 <= row.score <= 1 if has_letter else (row.score, row.spans) == (0, [])
        )
        assert row.score == pytest.approx(
            predictions[doc_id + len(EDGE_CASE_TEXTS)].score
        )
        assert (row.text, row.block) == (text, "mine")
    assert identify_languages(docs_df.limit(0), model).count() == 0
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )


def test_capped_training_sample_retains_rare_language(spark):
    docs_df = spark.range(500).select(
        concat(when(col("id") == 0, "zzz zzz ").otherwise("aaa aaa "), "id").alias(
            "text"
        ),
        when(col("id") == 0, "z").when(col("id") < 400, "a").alias("lang"),
    )
    model = fit_language_model(docs_df, max_examples=30, steps=10)
    assert model.languages == ("a", "z")
    unlabelled_model = fit_language_model(docs_df.filter("lang IS NULL"))
    rows = [
        identify_languages(documents(spark, ["zzz"]), m).first()
        for m in (model, unlabelled_model)
    ]
    assert [row.lang_pred for row in rows] == ["z", "und"]
