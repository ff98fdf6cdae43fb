"""Detection of calm and stressed return regimes with a two-state hidden Markov model per series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, collect_list, inline, sort_array, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

from ratewake.operators.index import SeriesIndex
from ratewake.operators.rows import filter_complete_cases, aggregate_by

# Each state's standard deviation and self-transition probability.
PARAMETERS = (
    "calm_volatility",
    "stressed_volatility",
    "calm_persistence",
    "stressed_persistence",
)
FLAGS = ("has_regimes", "converged")

# Clip returns at this many robust standard deviations so one outlier cannot form its own regime.
CLIP_DEVIATIONS = 6.0

# Transition pseudo-counts: initialise and weakly regularise towards regimes of about twenty rows.
_PRIOR_STAYS, _PRIOR_SWITCHES = 19.0, 1.0

# Convergence threshold on the relative change in every variance and switching probability.
_TOLERANCE = 0.005
MAX_ITERATIONS = 200

# Matrix size (series times rows) per vectorised fit, which bounds task memory.
_CELLS_PER_FIT = 500_000


def stress_probabilities(
    returns: DataFrame,
    index: SeriesIndex,
    value: str,
    max_iterations: int = MAX_ITERATIONS,
    min_bic_gain: float = 0.0,
) -> DataFrame:
    """Compute ``stress_probability`` per non-missing return, with ``PARAMETERS`` and ``FLAGS``.

    Each series has two zero-mean Gaussian states with low and high variance (Hamilton 1989), fitted
    by Baum-Welch (Rabiner 1989). Probabilities are smoothed, so they also depend on future rows.
    ``converged`` is false if the fit did not converge within ``max_iterations``.

    ``has_regimes`` is true only if two states improve the Bayesian information criterion (BIC) over
    a single state by more than ``min_bic_gain``. Any other series, regardless of length, is calm
    throughout and has only a ``calm_volatility``.

    The recursion is sequential in time, so each series, whose length is bounded by its date range,
    is processed in one task. Each task vectorises over hundreds of series.
    """
    history = sort_array(
        collect_list(struct(*index.order, F.col(value).cast("double")))
    )
    series = aggregate_by(
        filter_complete_cases(returns, [value]), index.keys, _rows=history
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.concatenate(
                [[0], batch["_rows"].value_lengths().to_numpy().cumsum()]
            )
            values = batch["_rows"].flatten().flatten()[-1].to_numpy()
            histories = np.split(values, offsets[1:-1])
            stress_probs, parameters, flags = _fit_in_batches(
                histories, max_iterations, min_bic_gain
            )
            prob_lists = pa.ListArray.from_arrays(offsets, stress_probs)
            result_cols = [
                prob_lists,
                *(pa.array(col, from_pandas=True) for col in (*parameters, *flags)),
            ]
            yield pa.record_batch([*batch.columns, *result_cols], schema.names)

    schema = StructType(
        [
            *series.schema,
            StructField("_stress", ArrayType(DoubleType())),
            *[StructField(name, DoubleType()) for name in PARAMETERS],
            *[StructField(name, BooleanType()) for name in FLAGS],
        ]
    )
    exploded = series.mapInArrow(fit_partition, schema).select(
        *index.keys, *PARAMETERS, *FLAGS, inline(arrays_zip("_rows", "_stress"))
    )
    row_fields = [*index.order, value]
    return exploded.select(*index.keys, "_rows.*", "_stress", *PARAMETERS, *FLAGS).toDF(
        *index.keys, *row_fields, "stress_probability", *PARAMETERS, *FLAGS
    )


def _fit_in_batches(
    series: list[np.ndarray], max_iterations: int, min_bic_gain: float
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Fit series in batches of similar length. Parameters that do not apply to a model are NaN."""
    stress_probs = [np.zeros(len(values)) for values in series]
    parameters = np.full((len(PARAMETERS), len(series)), np.nan)
    parameters[0] = 0
    has_regimes = np.zeros(len(series), bool)
    converged = np.ones(len(series), bool)
    pending = [i for i, values in enumerate(series) if values.any()]
    pending.sort(key=lambda i: -len(series[i]))
    while pending:
        max_length = len(series[pending[0]])
        batch_size = max(1, _CELLS_PER_FIT // max_length)
        batch, pending = pending[:batch_size], pending[batch_size:]
        sq_returns = np.full((max_length, len(batch)), np.nan)
        scales = np.array(
            [1.4826 * np.median(np.abs(series[i][series[i] != 0])) for i in batch]
        )
        for j, i in enumerate(batch):
            clipped = np.minimum(np.abs(series[i]) / scales[j], CLIP_DEVIATIONS)
            sq_returns[: len(clipped), j] = clipped**2
        posteriors, variances, persistence, converged[batch] = _baum_welch(
            sq_returns, max_iterations
        )
        has_regimes[batch] = (
            _bic_gain(sq_returns, variances, persistence) > min_bic_gain
        )
        for j, i in enumerate(batch):
            if has_regimes[i]:
                stress_probs[i] = posteriors[: len(series[i]), j]
                parameters[:, i] = [
                    *np.sqrt(variances[:, j]) * scales[j],
                    *persistence[:, j],
                ]
            else:
                parameters[0, i] = np.sqrt(np.nanmean(sq_returns[:, j])) * scales[j]
    return np.concatenate(stress_probs), parameters, [has_regimes, converged]


def _baum_welch(sq_returns: np.ndarray, max_iterations: int) -> tuple[np.ndarray, ...]:
    """Fit a model to each column of squared returns, padded at the end with NaN.

    Each column stops updating once it converges, so its result is independent of the other columns.
    """
    n_series = sq_returns.shape[1]
    observed = ~np.isnan(sq_returns)
    sq_returns = np.nan_to_num(sq_returns)
    variances = np.tile([[0.7], [4.0]], n_series)
    persistence = np.full(
        (2, n_series), _PRIOR_STAYS / (_PRIOR_STAYS + _PRIOR_SWITCHES)
    )
    stress_probs = np.zeros_like(sq_returns)
    active = np.arange(n_series)
    for iteration in range(1, max_iterations + 1):
        mask = observed.take(active, axis=1)
        data = sq_returns.take(active, axis=1)
        posteriors, self_transitions = _forward_backward(
            data, mask, variances[:, active], persistence[:, active]
        )
        stress_probs[:, active] = posteriors
        new_variances, new_persistence = _reestimate(
            data, mask, posteriors, self_transitions
        )
        ratios = [
            new_variances / variances[:, active],
            (1 - new_persistence) / (1 - persistence[:, active]),
        ]
        unconverged = np.abs(np.vstack(ratios) - 1).max(axis=0) > _TOLERANCE
        active = active[unconverged]
        if iteration == max_iterations or not len(active):
            break
        variances[:, active], persistence[:, active] = (
            new_variances[:, unconverged],
            new_persistence[:, unconverged],
        )
    swapped = variances[0] > variances[1]
    ordered_params = [
        np.where(swapped, pair[::-1], pair) for pair in (variances, persistence)
    ]
    return (
        np.where(swapped, 1 - stress_probs, stress_probs),
        *ordered_params,
        ~np.isin(np.arange(n_series), active),
    )


def _bic_gain(
    sq_returns: np.ndarray, variances: np.ndarray, persistence: np.ndarray
) -> np.ndarray:
    """Return the BIC improvement of two states (three extra parameters) over constant variance."""
    observed = ~np.isnan(sq_returns)
    sq_returns = np.nan_to_num(sq_returns)
    n_obs = observed.sum(axis=0)
    sum_squares = sq_returns.sum(axis=0)
    calm_var = variances[0]
    likelihood_ratio, prior_odds = _forward_filter(
        sq_returns, observed, variances, persistence
    )
    gain_over_calm = 2 * (
        np.log1p(prior_odds * likelihood_ratio) - np.log1p(prior_odds)
    ).sum(axis=0)
    calm_gain_over_single = (
        n_obs * (np.log(sum_squares / n_obs / calm_var) + 1) - sum_squares / calm_var
    )
    gain = gain_over_calm + calm_gain_over_single - 3 * np.log(n_obs)
    return np.where(n_obs > len(PARAMETERS), gain, -np.inf)


def _reestimate(
    sq_returns: np.ndarray,
    observed: np.ndarray,
    stress_probs: np.ndarray,
    self_transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Re-estimate each state's variance and persistence from the state posteriors (M-step)."""
    weights = np.array([1 - stress_probs, stress_probs]) * observed
    # One unit pseudo-observation prevents variance collapse on a run of zero returns.
    variances = (np.einsum("stc,tc->sc", weights, sq_returns) + 1) / (
        weights.sum(axis=1) + 1
    )
    total_transitions = weights[:, :-1].sum(axis=1, where=observed[1:])
    return variances, (self_transitions + _PRIOR_STAYS) / (
        total_transitions + _PRIOR_STAYS + _PRIOR_SWITCHES
    )


def _forward_filter(
    sq_returns: np.ndarray,
    observed: np.ndarray,
    variances: np.ndarray,
    persistence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's stressed-to-calm likelihood ratio and odds of stress given earlier rows."""
    (calm_var, stressed_var), (p_stay_calm, p_stay_stressed) = variances, persistence
    p_to_stressed = 1 - p_stay_calm
    p_to_calm = 1 - p_stay_stressed
    log_ratio = (
        observed
        * (
            sq_returns * (1 / calm_var - 1 / stressed_var)
            + np.log(calm_var / stressed_var)
        )
        / 2
    )
    likelihood_ratio = np.exp(np.clip(log_ratio, -50, 50))
    prior_odds = np.empty_like(likelihood_ratio)
    prior_odds[0] = p_to_stressed / p_to_calm
    for t in range(1, len(likelihood_ratio)):
        odds = prior_odds[t - 1] * likelihood_ratio[t - 1]
        prior_odds[t] = (p_to_stressed + p_stay_stressed * odds) / (
            p_stay_calm + p_to_calm * odds
        )
    return likelihood_ratio, prior_odds


def _forward_backward(
    sq_returns: np.ndarray,
    observed: np.ndarray,
    variances: np.ndarray,
    persistence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return posterior stress probabilities and expected self-transition counts per state (E-step).

    With two states, the forward and backward passes each track only the stressed-to-calm ratio.
    """
    p_stay_calm, p_stay_stressed = persistence
    p_to_stressed = 1 - p_stay_calm
    p_to_calm = 1 - p_stay_stressed
    likelihood_ratio, prior_odds = _forward_filter(
        sq_returns, observed, variances, persistence
    )
    backward = np.ones_like(likelihood_ratio)
    for t in range(len(likelihood_ratio) - 1, 0, -1):
        odds = backward[t] * likelihood_ratio[t]
        backward[t - 1] = (p_to_calm + p_stay_stressed * odds) / (
            p_stay_calm + p_to_stressed * odds
        )

    joint_ratio = likelihood_ratio * backward
    stress_probs = 1 - 1 / (1 + prior_odds * joint_ratio)
    next_ratio = joint_ratio[1:]
    has_next = observed[1:]
    calm_to_calm = (
        has_next
        * (1 - stress_probs[:-1])
        * p_stay_calm
        / (p_stay_calm + p_to_stressed * next_ratio)
    )
    stressed_to_stressed = (
        has_next
        * stress_probs[:-1]
        * (1 - p_to_calm / (p_to_calm + p_stay_stressed * next_ratio))
    )
    return stress_probs, np.array(
        [calm_to_calm.sum(axis=0), stressed_to_stressed.sum(axis=0)]
    )
