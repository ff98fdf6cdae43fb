"""Pairwise correlations for one tile of monthly series, using matrix products within a task.

A tile has one row per series: ``group``, ``name``, its ``own`` block, the ``other`` block it is
compared against, and the arrays ``months`` and ``values``. The values are centred near zero.
"""

import numpy as np
import pyarrow as pa

# Sentinel correlation for a pair of series that cannot be compared.
NO_MATCH = -2.0

# Number of pairs per batch, chosen so that the intermediate matrices fit in the CPU cache.
_PAIRS_PER_BATCH = 128_000

# A series is treated as constant if its ratio of centred to raw sum of squares is at most this.
_ZERO_VARIANCE_TOLERANCE = 1e-13

_OUTPUT_COLUMNS = ["group", "name", "peer", "n", "r"]


def find_peers_in_tile(tile: pa.Table, top_n: int, min_overlap: int) -> pa.Table:
    """Return each series' ``top_n`` peers from its ``other`` block, with exact ``n`` and ``r``."""
    tile = tile.sort_by("name")
    matrix = _to_matrix(tile)
    own_block = tile["own"].to_numpy()
    other_block = tile["other"].to_numpy()
    left_idx = np.flatnonzero(own_block <= other_block)
    right_idx = np.flatnonzero(own_block >= other_block)
    r = _compute_pairwise_correlations(matrix[left_idx], matrix[right_idx], min_overlap)
    if own_block[0] == other_block[0]:
        np.fill_diagonal(r, NO_MATCH)
        query_idx, peer_idx = _select_top_candidates(r, left_idx, right_idx, top_n)
    else:
        query_idx, peer_idx = np.hstack(
            [
                _select_top_candidates(r, left_idx, right_idx, top_n),
                _select_top_candidates(r.T, right_idx, left_idx, top_n),
            ]
        )
    n, r = _compute_exact_correlations(matrix[query_idx], matrix[peer_idx])
    query_keys = tile.select(["group", "name"]).take(query_idx)
    return pa.table(
        [*query_keys.columns, tile["name"].take(peer_idx), n, r], _OUTPUT_COLUMNS
    )


def _to_matrix(tile: pa.Table) -> np.ndarray:
    """Pivot a tile to one row per series and one column per observed month, with NaN for gaps."""
    months = tile["months"].combine_chunks()
    values = tile["values"].combine_chunks()
    unique_months, col_idx = np.unique(months.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(months)), months.value_lengths().to_numpy())
    matrix = np.full((len(months), len(unique_months)), np.nan)
    matrix[row_idx, col_idx] = values.flatten().to_numpy()
    return matrix


def _compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Correlate each row of ``left`` with each row of ``right`` over their overlapping months.

    Results are rounded so that floating-point noise does not break ties.
    """

    def prepare_operands(
        matrix: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_missing = np.isnan(matrix)
        values = np.where(is_missing, 0.0, matrix)
        return 1.0 - is_missing, values, values**2

    result = np.empty((len(left), len(right)))
    y_observed, y, y_squared = prepare_operands(np.ascontiguousarray(right.T))
    batch_size = max(1, _PAIRS_PER_BATCH // max(len(right), 1))
    for start in range(0, len(left), batch_size):
        x_observed, x, x_squared = prepare_operands(left[start : start + batch_size])
        n = x_observed @ y_observed
        x_sum = x @ y_observed
        y_sum = x_observed @ y
        x_raw_ss = n * (x_squared @ y_observed)
        y_raw_ss = n * (x_observed @ y_squared)
        x_centred_ss = x_raw_ss - x_sum**2
        y_centred_ss = y_raw_ss - y_sum**2
        with np.errstate(invalid="ignore", divide="ignore"):
            r = (n * (x @ y) - x_sum * y_sum) / np.sqrt(x_centred_ss * y_centred_ss)
        is_constant = (x_centred_ss <= _ZERO_VARIANCE_TOLERANCE * x_raw_ss) | (
            y_centred_ss <= _ZERO_VARIANCE_TOLERANCE * y_raw_ss
        )
        np.putmask(r, is_constant | (n < min_overlap), NO_MATCH)
        r.round(11, out=result[start : start + batch_size])
    return result


def _select_top_candidates(
    r: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray, top_n: int
) -> np.ndarray:
    """Pair each query index with its ``top_n`` candidates, breaking ties by input (name) order."""
    r, row_idx = r.copy(), np.arange(len(r))
    selected = np.full((len(r), top_n), -1)
    for rank in range(min(top_n, len(candidate_idx))):
        best_idx = r.argmax(axis=1)
        selected[:, rank] = np.where(r[row_idx, best_idx] > NO_MATCH, best_idx, -1)
        r[row_idx, best_idx] = NO_MATCH
    return np.array(
        [
            query_idx[np.nonzero(selected >= 0)[0]],
            candidate_idx[selected[selected >= 0]],
        ]
    )


def _compute_exact_correlations(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and correlation for corresponding rows of ``x`` and ``y``.

    Each pair is centred on its overlapping months, which the matrix products cannot do.
    """
    overlap_mask = ~np.isnan(x + y)
    n = overlap_mask.sum(axis=1)

    def sum_rows(terms: np.ndarray) -> np.ndarray:
        # cumsum fixes the summation order, so results do not depend on the tile's other months.
        return np.cumsum(np.where(overlap_mask, terms, 0.0), axis=1)[:, -1:].ravel()

    x = x - (sum_rows(x) / n)[:, None]
    y = y - (sum_rows(y) / n)[:, None]
    return n, np.clip(
        sum_rows(x * y) / np.sqrt(sum_rows(x * x) * sum_rows(y * y)), -1, 1
    )
