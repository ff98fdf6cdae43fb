"""Smith-Waterman (1981) local alignment of two word sequences in linear memory."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment's score and its word span ``first:end`` in the passage."""

    score: int
    first: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment, or None if no alignment reaches ``min_score``.

    A forward pass finds the end position and a backward pass from there finds the start. Ties are
    broken by the earliest end position in the passage.
    """
    score, query_end, end = _best_cell(query, passage)
    if score == 0 or score < min_score:
        return None
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum of the score matrix and its end positions in the query and passage.

    Iterates over the shorter sequence so that NumPy can vectorize over the longer one.
    """
    if len(query) <= len(passage):
        cells = (
            (-score, column, row) for score, row, column in _row_maxima(query, passage)
        )
    else:
        cells = (
            (-score, row, column) for score, row, column in _row_maxima(passage, query)
        )
    neg_score, passage_end, query_end = min(cells, default=(0, 0, 0))
    return -neg_score, query_end, passage_end


def _row_maxima(
    row_words: np.ndarray, column_words: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield each row's first maximum cell. Horizontal gaps are scored with a cumulative maximum."""
    gap_penalties = GAP * np.arange(len(column_words) + 1, dtype=np.int32)
    row = np.zeros_like(gap_penalties)
    for row_index, word in enumerate(row_words, 1):
        diagonal = row[:-1] + MISMATCH
        diagonal[column_words == word] += MATCH - MISMATCH
        np.maximum(np.maximum(diagonal, row[1:] + GAP), 0, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        yield row.item(column_index), row_index, column_index
