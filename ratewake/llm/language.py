"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's affixes, byte n-grams and lexicon entry, and learned
transitions model language switches (Lafferty, McCallum and Pereira, 2001). Forward-backward gives
per-word language probabilities, so code-switched text is labelled span by span.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from ratewake.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    changes,
    null_unless,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
    to_struct_list_array,
)
from ratewake.llm.chain import Posterior
from ratewake.llm.frames import (
    SLICE_BYTES,
    Columns,
    map_texts,
    quoted_col,
    broadcast_model,
)
from ratewake.llm.words import LOW_BYTE_MASKS, Words

UNDETERMINED = "und"
RESULT_COLUMNS = (
    "lang_pred string, score double, familiarity double, "
    "spans array<struct<lang: string, first_word: long, n_words: long>>"
)

_FEATURE_BITS = 18
_NGRAM_BYTES = (1, 2, 3, 4)
_AFFIX_BYTES = (2, 3, 4, 5, 6)
_LEXICON_MIN_COUNT = 3
_PURITY_LEVELS = 4
_CHAIN_WORDS = 48
_CHAINS_PER_STEP = 48
_MEAN_STRETCH = 16
_LEARNING_RATE = 0.2
# The CRF quickly memorizes the training words. Word dropout makes it learn from context too.
_DROPOUT_RATE = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of training words, each mapped to its most frequent language and purity."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def count(cls, hashes: np.ndarray, labels: np.ndarray) -> "Lexicon":
        """Build a lexicon from the words frequent enough to have reliable language counts."""
        unique_hashes, word_ids, totals = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        pairs, counts = np.unique(word_ids << 32 | labels, return_counts=True)
        order = np.lexsort((-counts, pairs >> 32))
        top_idx = order[changes(pairs[order] >> 32)]
        purity = (_PURITY_LEVELS - 1) * counts[top_idx] // totals
        entries = 1 + (pairs[top_idx] & 0xFFFFFFFF) * _PURITY_LEVELS + purity
        is_frequent = totals >= _LEXICON_MIN_COUNT
        return cls(unique_hashes[is_frequent], entries[is_frequent].astype(np.uint64))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.hashes):
            return np.zeros_like(hashes)
        idx = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return self.entries[idx] * (self.hashes[idx] == hashes)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Uses about 1 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    known_pairs: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


class _WordForms:
    """Distinct words, normalized to lower-case letters and padded with a space on each side."""

    def __init__(self, words: Words):
        self.codes, examples = words.distinct()
        letters = pc.replace_substring_regex(
            words.strings(examples), r"[^\p{L}\p{M}]+", ""
        )
        data, bounds = get_byte_buffers(
            pc.binary_join_element_wise("", pc.utf8_lower(letters), "", " ")
        )
        self.forms = Words(data, bounds[:-1], bounds[1:], np.arange(len(bounds)))
        self.has_letter = np.diff(bounds) > 2
        self.byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        self._bounds = bounds

    def familiarity(self, known_pairs: np.ndarray) -> np.ndarray:
        """Return each word form's fraction of known byte bigrams, or 0 if it has no letters."""
        is_known = known_pairs.take(self.byte_pairs)
        is_known[self._bounds[:-1]] = False
        return (
            self.has_letter
            * segment_sums(is_known, self._bounds)
            / (np.diff(self._bounds) - 1)
        )


class _Features:
    """Hashed word-form features, with one row per feature type and one column per word or byte."""

    def __init__(self, forms: Words, indices: np.ndarray | slice, lexicon: Lexicon):
        sizes = forms.ends[indices] - forms.starts[indices]
        self.offsets = lengths_to_offsets(sizes)
        starts, ends = self.offsets[:-1], self.offsets[1:]
        windows = forms.read(
            ranges(forms.starts[indices], sizes), -ranges(-sizes, sizes)
        )
        word_features = [lexicon.look_up(forms.hashes[indices])]
        for size in _AFFIX_BYTES:
            word_features.append(windows.take(starts) & LOW_BYTE_MASKS[size + 1])
            word_features.append(windows.take(np.maximum(ends - size - 1, starts)))
        self.of_words = [
            _hash_features(values, kind) for kind, values in enumerate(word_features)
        ]
        self.of_bytes = [
            _hash_features(windows & LOW_BYTE_MASKS[size], 255 - size)
            for size in _NGRAM_BYTES
        ]

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each word form and language."""
        per_byte = sum(weights.take(features, axis=0) for features in self.of_bytes)
        per_word = sum(weights.take(features, axis=0) for features in self.of_words)
        return per_word + segment_sums(per_byte, self.offsets, np.float32)

    def listed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of feature IDs and the indices of their word forms."""
        sizes = np.diff(self.offsets)
        word_ids = [np.arange(len(sizes))] * len(self.of_words)
        word_ids += [lengths_to_segment_ids(sizes)] * len(self.of_bytes)
        return np.concatenate(self.of_words + self.of_bytes), np.concatenate(word_ids)


def _hash_features(values: np.ndarray, kind: int) -> np.ndarray:
    """Hash values of up to seven bytes to feature IDs, in place."""
    values <<= np.uint64(8)
    values |= np.uint64(kind)
    values *= GOLDEN_GAMMA
    values >>= np.uint64(64 - _FEATURE_BITS)
    return values.view(np.int64)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 4000,
    example_chars: int = 600,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit the CRF on documents labelled with one language each.

    Training uses a hash-based sample of at most ``max_examples`` documents, balanced across
    languages, and takes ``example_chars`` characters from a random offset in each. Spans of these
    excerpts are concatenated into code-switched sequences with per-word labels, and AdaGrad runs
    for ``steps`` steps to maximize the conditional likelihood. Rows with a null label or no
    letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_examples(
        docs, text_col, label_col, max_examples, example_chars, seed
    )
    words = Words.split(sample["excerpt"])
    word_forms = _WordForms(words)
    has_letter = word_forms.has_letter[word_forms.codes]
    doc_labels = sample["label"].to_pylist()
    languages = tuple(sorted(set(doc_labels)))
    labels = np.array([languages.index(lang) for lang in doc_labels], np.int64)[
        words.owners[has_letter]
    ]
    codes = word_forms.codes[has_letter]
    model = LanguageModel(
        languages,
        Lexicon.count(word_forms.forms.hashes[codes], labels),
        np.bincount(word_forms.byte_pairs, minlength=1 << 16) > 0,
        np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(codes):
        _run_gradient_ascent(model, word_forms.forms, codes, labels, steps, seed)
    return model


def _sample_examples(
    docs: DataFrame,
    text_col: str,
    label_col: str,
    max_examples: int,
    example_chars: int,
    seed: int,
) -> pa.Table:
    """Sample excerpts, sorted by label, redistributing the unused quota of rare languages."""
    text = quoted_col(text_col)
    text_hash = xxhash64(text, lit(seed))
    start = (
        pmod(text_hash, greatest(length(text) - example_chars + 1, lit(1))).cast("int")
        + 1
    )
    labelled = docs.filter(
        quoted_col(label_col).isNotNull() & text.rlike(r"\p{L}")
    ).select(
        quoted_col(label_col).cast("string").alias("label"),
        text_hash.alias("draw"),
        text.substr(start, lit(example_chars)).alias("excerpt"),
    )
    label_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy("count", "label")
        .limit(max_examples)
        .collect()
    )
    fractions, remaining = {}, max_examples
    for i, (label, available) in enumerate(label_counts):
        quota = min(available, remaining / (len(label_counts) - i))
        fractions[label], remaining = quota / available, remaining - quota
    fractions = fractions or {"": 1.0}
    fraction_map = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))
    sample_key = (
        pmod(xxhash64("draw"), lit(1 << 53)) / (1 << 53) / fraction_map[col("label")]
    )
    sampled = labelled.withColumn("lot", sample_key).filter("lot < 1").distinct()
    return (
        sampled.orderBy("lot", "label").limit(max_examples).toArrow().sort_by("label")
    )


def _run_gradient_ascent(
    model: LanguageModel,
    forms: Words,
    codes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Train the model in place on sequences of spans from uniformly sampled languages."""
    rng = np.random.default_rng(seed)
    identity = np.eye(len(model.languages))
    bounds = np.append(np.flatnonzero(changes(labels)), len(labels))
    lengths = np.full(_CHAINS_PER_STEP, _CHAIN_WORDS)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(identity)
    for _ in range(steps):
        lang_idx = rng.integers(len(bounds) - 1, size=lengths.sum())
        starts = rng.integers(bounds[lang_idx], bounds[lang_idx + 1])
        span_lengths = rng.geometric(1 / _MEAN_STRETCH, len(starts))
        batch_idx = ranges(
            starts, np.minimum(span_lengths, bounds[lang_idx + 1] - starts)
        )[: len(starts)]

        keep_mask = rng.random(len(batch_idx)) >= _DROPOUT_RATE
        features = _Features(forms, codes[batch_idx[keep_mask]], model.lexicon)
        emissions = np.zeros((len(batch_idx), len(identity)))
        emissions[keep_mask] = features.emissions(model.weights)
        posterior = Posterior(emissions, lengths, model.transitions)
        targets = identity[labels[batch_idx]]

        feature_ids, word_ids = features.listed()
        active_ids, inverse = np.unique(feature_ids, return_inverse=True)
        errors = (targets - posterior.marginals())[keep_mask].T
        gradient = np.column_stack(
            [np.bincount(inverse, error[word_ids]) for error in errors]
        )
        weight_grad_sq[active_ids] += gradient**2
        model.weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_ids])
        )

        targets = targets.reshape(_CHAINS_PER_STEP, _CHAIN_WORDS, -1)
        gradient = np.einsum("cwa,cwb->ab", targets[:, :-1], targets[:, 1:])
        gradient -= posterior.expected_transitions()
        transition_grad_sq += gradient**2
        model.transitions[:] += _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of every word in each document, without a shuffle.

    Returns one row per input row: the ``keep`` columns, ``lang_pred`` (the language with the
    highest expected word count), ``score`` (its expected fraction of the words), ``spans`` of
    words with the same most likely language, and ``familiarity`` (the mean fraction of a word's
    byte bigrams seen in training). Familiarity is low for unseen scripts, regardless of the score.
    Text is split on whitespace; a word with no letters takes its neighbours' language and does not
    count towards the document-level prediction.

    Null texts, texts with no letters, and all texts if the model has no languages get ``und``,
    zero scores and no spans. Ties go to the language that sorts first. Duplicate rows get
    identical results, result columns overwrite ``keep`` columns of the same name, and empty input
    gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        docs,
        {"text": quoted_col(text_col)},
        keep,
        RESULT_COLUMNS,
        lambda batch: _predict_languages(model_broadcast.value, batch["text"]),
        2 * SLICE_BYTES // max(len(model.languages), 4),
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Columns:
    if not model.languages:
        defaults = {
            "lang_pred": UNDETERMINED,
            "score": 0.0,
            "familiarity": 0.0,
            "spans": [],
        }
        return {name: [value] * len(texts) for name, value in defaults.items()}
    words = Words.split(null_unless(pc.match_substring_regex(texts, r"\p{L}"), texts))
    word_forms = _WordForms(words)
    features = _Features(word_forms.forms, slice(None), model.lexicon)
    emissions = features.emissions(model.weights) * word_forms.has_letter[:, None]
    emissions = emissions.take(word_forms.codes, axis=0)
    marginals = Posterior(emissions, words.counts, model.transitions).marginals()

    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(changes(predictions, words.owners))
    span_rows = words.owners[span_starts]
    marginals[~word_forms.has_letter[word_forms.codes]] = 0
    expected_counts = segment_sums(marginals, words.offsets, np.float64)
    familiarity = word_forms.familiarity(model.known_pairs)[word_forms.codes]
    totals = expected_counts.sum(axis=1).clip(min=1)
    return {
        "lang_pred": labels.take(
            np.where(words.counts, expected_counts.argmax(axis=1), len(labels) - 1)
        ),
        "score": expected_counts.max(axis=1) / totals,
        "familiarity": (
            segment_sums(familiarity, words.offsets, np.float64) / totals
        ).clip(max=1),
        "spans": to_struct_list_array(
            span_rows,
            len(texts),
            lang=labels.take(predictions[span_starts]),
            first_word=span_starts - words.offsets[span_rows],
            n_words=np.diff(span_starts, append=len(words)),
        ),
    }
