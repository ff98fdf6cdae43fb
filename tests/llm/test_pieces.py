import math
import os
import struct
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from ratewake.llm.piece_lattice import Vocabulary
from ratewake.llm.pieces import decode_pieces, load_vocabulary, sample_segmentations
from ratewake.llm.queries import sampled_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def enumerate_segmentations(processor, vocabulary, text: str) -> dict[tuple, float]:
    """Map every possible SentencePiece segmentation of the text to its probability."""

    def iter_segmentations(suffix: str):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:size])) != processor.unk_id():
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in iter_segmentations(suffix[size:])
                )

    segmentations = iter_segmentations(processor.normalize(text))
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sampled_segmentations_are_distinct_and_decode_with_sentencepiece(
    spark, library
):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.001")}
    samples_by_doc = defaultdict(set)
    for row in sampled_segmentations(spark, get_sample_data_dir("sf0.001")).collect():
        assert library.decode(row.ids) == texts[row.doc_id] and row.round_trip
        assert (
            row.n_tokens == len(row.ids)
            and row.log_prob <= 0
            and row.log_inclusion <= 0
        )
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    assert all(
        len(samples_by_doc[doc_id]) == 3
        for doc_id, text in texts.items()
        if len(text) > 5
    )


def test_large_sample_returns_every_segmentation_once(spark, library, vocabulary):
    expected = enumerate_segmentations(library, vocabulary, "the  rate")
    rows = sample_segmentations(
        documents(spark, ["the  rate"]), vocabulary, 10**3, ALPHA
    ).collect()
    assert len(rows) == len(expected) < 10**3
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert all(row.log_inclusion == 0 for row in rows)


def test_samples_without_replacement_with_unbiased_weights(spark, library, vocabulary):
    probs = enumerate_segmentations(library, vocabulary, "cut a")
    n_trials = 20_000
    docs_df = spark.range(n_trials).selectExpr("id AS doc_id", "'cut a' AS text")
    frequencies = [Counter(), Counter(), Counter(), Counter()]
    weights = Counter()
    for row in (
        sample_segmentations(docs_df, vocabulary, 4, ALPHA).toArrow().to_pylist()
    ):
        frequencies[row["sample"]][tuple(row["ids"])] += 1 / n_trials
        weights[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        actual = (frequencies[0][ids], frequencies[1][ids], weights[ids])
        assert actual == pytest.approx((prob, second_draw_prob, prob), abs=0.012)


def test_unigram_ranking_matches_sentencepiece_nbest(spark):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        """Serialize one piece of a synthetic model in the SentencePiece protobuf wire format."""
        encoded = piece.encode()
        fields = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            10,
            len(encoded),
            encoded,
            21,
            score,
            24,
            piece_type,
        )
        return bytes([10, len(fields)]) + fields

    scores = {
        "▁": -2.1,
        "a": -2.9,
        "b": -3.7,
        "▁a": -3.05,
        "ab": -4.33,
        "▁ab": -5.71,
        "漢字": -6.5,
    }
    model = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*piece) for piece in scores.items()
    )
    docs_df = documents(spark, [" ab漢字é  ba"])
    rows = (
        sample_segmentations(docs_df, Vocabulary(model), 99, 1.0)
        .sort("log_prob")
        .collect()
    )
    processor = SentencePieceProcessor(model_proto=model)
    nbest = processor.nbest_encode(docs_df.first().text, nbest_size=99)
    assert [rows[-1 - n].ids for n in range(8)] == nbest[:8] and len(rows) == len(nbest)


def test_sampling_is_deterministic_for_row_key_and_seed(spark, vocabulary):
    docs_df = documents(
        spark, [(doc_id, "segmentations of one sentence") for doc_id in (1, 2, None)]
    )

    def collect_samples(df, seed=0):
        rows = sample_segmentations(df, vocabulary, alpha=0.05, seed=seed).collect()
        return {(row.doc_id, row["sample"]): row.ids for row in rows}

    baseline = collect_samples(docs_df)
    with_extra_rows = collect_samples(
        documents(spark, [(9, "other words")]).union(docs_df).union(docs_df).coalesce(1)
    )
    assert baseline.items() <= with_extra_rows.items()
    assert baseline[1, 0] != baseline[2, 0] and baseline != collect_samples(
        docs_df, seed=1
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "space▁mark"])
    )
    encoded_df = sample_segmentations(docs_df, vocabulary, keep=["block", "ids"])
    rows = decode_pieces(
        encoded_df, vocabulary, keep=["doc_id", "block", "round_trip"]
    ).collect()
    expected = [text or "" for text in EDGE_CASE_TEXTS] + ["space mark"]
    assert {(row.doc_id, row.text) for row in rows} == set(enumerate(expected))
    assert {row.doc_id for row in rows if not row.round_trip} == {len(EDGE_CASE_TEXTS)}
    assert [sum(row.doc_id == doc_id for row in rows) for doc_id in (0, 1, 3)] == [
        1,
        1,
        3,
    ]
    assert sample_segmentations(docs_df.limit(0), vocabulary).count() == 0
    assert sample_segmentations(documents(spark, [None]), vocabulary).first().ids == []


def test_decode_handles_special_null_and_invalid_ids(spark, library, vocabulary):
    ids = [library.bos_id(), *library.encode("Hello\nworld 🙂"), library.eos_id()]
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [(0, ids), (1, None), (2, [None, -1, 10**6]), (3, [lead_byte_id])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert dict(decoded_df.collect()) == {
        0: library.decode(ids),
        1: None,
        2: "",
        3: "�",
    }
