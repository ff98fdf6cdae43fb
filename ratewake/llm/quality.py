"""Quality filtering: remove low-quality lines, then flag documents by the fraction removed."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratewake.llm.arrays import (
    changes,
    coverage_mask,
    to_list_array,
    mix64,
    null_unless,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from ratewake.llm.frames import Columns, map_texts, quoted_col
from ratewake.llm.words import Words, byte_class, in_class

RULES = (
    "navigation",
    "symbols",
    "shouting",
    "stutter",
    "boilerplate",
    "punctuation",
    "duplicate",
)
RESULT_COLUMNS = (
    "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, lost_share double, "
    f"removed_lines struct<{', '.join(f'{rule}: long' for rule in RULES)}>"
)

# Common website boilerplate phrases in English, German, French and Spanish.
BOILERPLATE_PATTERNS = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
    "privacy policy|datenschutzerklärung|politique de confidentialité|política de privacidad",
    "terms of (use|service)|nutzungsbedingungen|mentions légales|aviso legal",
    "cookie (policy|settings)|(uses?|use of|accept( all)?|verwendet|utilise des|utiliza) cookies",
    "(enable|requires) javascript|javascript (is disabled|must be enabled)",
    "(subscribe to|sign up for) our newsletter|follow us on|share (this|on)\\b",
    "^\\W*(read more|click here|skip to (main )?content|back to top|log ?in|sign (in|up))\\b",
    "lorem ipsum",
)
# Wording typical of actual notices and placeholder text, but rare in prose that discusses them.
NOTICE_PATTERNS = (
    "(all rights reserved|alle rechte vorbehalten)(\\.|$)",
    "(tous droits réservés|derechos reservados)(\\.|$)",
    "no part of this \\w+ may be|without (the )?(prior |express )*written (permission|consent)",
    "\\b(we( and our partners)?|(this|our) (web ?)?site) (also )?uses? cookies",
    "(seite|site) verwendet cookies|site (web )?utilise des cookies|(sitio|web) utiliza cookies",
    "\\byou (agree|consent) to (our|the use)\\b|accept all cookies",
    "please enable javascript|javascript (is disabled in your|must be enabled)",
    "(subscribe to|sign up for) our newsletter",
    "lorem ipsum dolor|\\bsit amet\\b|\\badipi?sci?ng\\b",
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_SEPARATOR = r"\||\s[»›•·>/]\s"
_SENTENCE_END = r"""[.!?:;…]["'”’»)\]]*(\s|$)|[。！？؟।]"""


@dataclass(frozen=True)
class LineRules:
    """Line and document thresholds. A removed line is attributed to the first matching rule:

    - ``navigation``: more than ``max_separators`` menu separators per word;
    - ``symbols``: three or more of ``#*$%&|<>``, making up over ``max_symbols`` of its characters;
    - ``shouting``: more than ``max_outbursts`` punctuation runs such as ``!!`` per word;
    - ``stutter``: more than ``max_stutter`` of its words repeat the previous word;
    - ``boilerplate``: it contains a boilerplate phrase, and has at most ``boilerplate_words`` words
      per phrase plus ``notice_words`` per ``notices`` match (which may overlap a phrase);
    - ``punctuation``: it contains no sentence-ending punctuation;
    - ``duplicate``: it is identical to an earlier line.

    A document is rejected if removed lines account for more than ``max_loss`` of its word
    characters. Independently of the line rules, it must have at least ``min_words`` words, with at
    most ``max_repeat_percent`` of them in duplicate n-grams of ``repeat_window`` words.
    """

    max_separators: float = 0.15
    max_symbols: float = 0.1
    max_outbursts: float = 0.2
    max_stutter: float = 0.5
    boilerplate_words: int = 30
    boilerplate: Sequence[str] = BOILERPLATE_PATTERNS
    max_loss: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    notice_words: int = 60
    notices: Sequence[str] = NOTICE_PATTERNS


def clean_lines(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Clean and score each full text without a shuffle. Rejected rows are flagged, not dropped.

    Returns the ``keep`` columns, the cleaned ``text``, the ``kept`` flag, ``lost_share`` and
    per-rule counts in ``removed_lines``. ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` are computed on the input, and ``base_failed`` flags
    input that is too short or too repetitive. Lines are split on line feeds, and words on ASCII
    whitespace.

    Blank lines are preserved. Null text stays null; null and empty texts have all-zero metrics and
    are rejected. A ratio exactly at its threshold passes. Duplicate rows get identical results,
    result columns replace ``keep`` columns of the same name, and empty input produces empty output.
    """
    inputs = {"text": quoted_col(text_col)}
    return map_texts(
        docs,
        inputs,
        keep,
        RESULT_COLUMNS,
        lambda batch: _clean_batch(batch["text"], rules),
    )


def _clean_batch(texts: pa.Array, rules: LineRules) -> Columns:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy().astype(np.int64)
    line_words = Words.split(lines)
    doc_words = Words(
        line_words.data,
        line_words.starts,
        line_words.ends,
        line_words.offsets[line_offsets],
    )

    sizes = pc.binary_length(lines).to_numpy()
    whitespace_counts = sizes - segment_sums(
        line_words.ends - line_words.starts, line_words.offsets
    )
    char_counts = pc.utf8_length(lines).to_numpy() - whitespace_counts
    symbol_counts = segment_sums(
        in_class(line_words.data, _SYMBOLS), lengths_to_offsets(sizes)
    )
    is_duplicate = _is_duplicate_line(
        lines, lengths_to_segment_ids(np.diff(line_offsets))
    ) & (line_words.counts > 0)
    failures = _evaluate_rules(lines, line_words, char_counts, symbol_counts, rules) | {
        "duplicate": is_duplicate
    }
    failed_rule = np.select([failures[rule] for rule in RULES], range(len(RULES)), -1)
    failed_rule[line_words.counts == 0] = -1
    keep_mask = failed_rule < 0

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, line_offsets)

    n_words = doc_words.counts
    n_repeat_words = _count_repeated_words(doc_words, rules.repeat_window)
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    removed_ratio = sum_per_doc(char_counts * ~keep_mask) / sum_per_doc(
        char_counts
    ).clip(min=1)
    cleaned = pc.binary_join(
        to_list_array(
            lines.filter(keep_mask), lengths_to_offsets(sum_per_doc(keep_mask))
        ),
        "\n",
    )
    removed_counts = [
        sum_per_doc(failed_rule == rule_index) for rule_index in range(len(RULES))
    ]
    return {
        "text": null_unless(texts.is_valid(), cleaned),
        "n_words": n_words,
        "word_chars": sum_per_doc(char_counts),
        "n_symbols": sum_per_doc(symbol_counts),
        "n_dup_lines": sum_per_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= rules.max_loss),
        "lost_share": removed_ratio,
        "removed_lines": pa.StructArray.from_arrays(removed_counts, RULES),
    }


def _evaluate_rules(
    lines: pa.Array,
    line_words: Words,
    char_counts: np.ndarray,
    symbol_counts: np.ndarray,
    rules: LineRules,
) -> dict[str, np.ndarray]:
    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    word_counts = line_words.counts
    adjacent_repeats = segment_sums(
        ~changes(line_words.hashes, line_words.owners), line_words.offsets
    )
    return {
        "navigation": count_matches(_SEPARATOR) > rules.max_separators * word_counts,
        "symbols": (symbol_counts >= 3)
        & (symbol_counts > rules.max_symbols * char_counts),
        "shouting": count_matches(r"[!?]{2,}") > rules.max_outbursts * word_counts,
        "stutter": adjacent_repeats > rules.max_stutter * word_counts,
        "boilerplate": _is_boilerplate(lines, word_counts, rules),
        "punctuation": ~np.asarray(pc.match_substring_regex(lines, _SENTENCE_END)),
    }


def _is_boilerplate(
    lines: pa.Array, word_counts: np.ndarray, rules: LineRules
) -> np.ndarray:
    """Flag lines by phrase density, so long notices fail but prose mentioning a phrase passes."""

    def build_regex(patterns: Sequence[str]) -> str:
        return "(?i)" + (
            "|".join(f"(?:{pattern})" for pattern in patterns) or r"[^\s\S]"
        )

    mask = np.array(pc.match_substring_regex(lines, build_regex(rules.boilerplate)))
    n_phrases, n_notices = (
        pc.count_substring_regex(lines.filter(mask), build_regex(patterns))
        .to_numpy()
        .astype(np.int64)
        for patterns in (rules.boilerplate, rules.notices)
    )
    mask[mask] = (
        word_counts[mask]
        <= rules.boilerplate_words * n_phrases + rules.notice_words * n_notices
    )
    return mask


def _is_duplicate_line(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts = words.window_starts(window)
    keys = words.window_hashes(window)[starts] + mix64(
        words.owners[starts].view(np.uint64)
    )
    order = np.argsort(keys)
    is_first = changes(keys[order])
    is_unique = is_first & np.roll(is_first, -1)
    return segment_sums(
        coverage_mask(starts[order[~is_unique]], window, len(words)), words.offsets
    )
