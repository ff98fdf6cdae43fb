"""Deterministic sampling and resampling, independent of row order and partitioning."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    xxhash64,
)

from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import (
    filter_complete_cases,
    aggregate_by,
    get_top_n_per_key,
)
from ratewake.sources.scratch import materialize

# Number of samples resampled per matrix multiplication. Limits memory usage per task.
_RESAMPLES_PER_BATCH = 256


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    Selects the rows with the lowest hash of ``id_cols``. The ``weight`` column is the number of
    input rows that each sampled row represents.
    """
    materialized_df = materialize(df)
    order_by = [xxhash64(lit(seed), *id_cols), *id_cols]
    # Pre-sample in 64 salt buckets so a skewed stratum doesn't send all candidates to one task.
    salt = pmod(F.hash(*id_cols), lit(64))
    sampled_df = get_top_n_per_key(
        get_top_n_per_key(materialized_df, order_by, size, [*strata, salt]),
        order_by,
        size,
        strata,
    )
    with_counts_df = join_lookup(
        sampled_df, aggregate_by(materialized_df, strata, _rows="count(*)"), strata
    )
    return with_counts_df.select(
        *df.columns, expr(f"_rows / least(_rows, {size}) AS weight")
    )


def bootstrap_mean(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    confidence: float = 0.95,
    resamples: int = 4000,
    min_rows: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n``, ``mean`` and a percentile bootstrap confidence interval per group.

    Groups with fewer than ``min_rows`` values are dropped. Each group is collected into one row,
    so this is intended for the small samples that need a bootstrap (Efron 1979), such as the events
    of one series. Samples of equal size share their resampling counts, which reduces resampling to
    a matrix multiplication.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("lower_limit double, upper_limit double")
    def compute_confidence_interval(samples: pd.Series) -> pd.DataFrame:
        sizes = samples.map(len).to_numpy()
        limits = np.empty((len(samples), 2))
        for size in np.unique(sizes):
            rng = np.random.default_rng([seed, size])
            weights = rng.multinomial(size, np.full(size, 1 / size), resamples) / size
            row_indices = np.flatnonzero(sizes == size)
            for start in range(0, len(row_indices), _RESAMPLES_PER_BATCH):
                batch = row_indices[start : start + _RESAMPLES_PER_BATCH]
                values = np.stack(samples.iloc[batch].to_list())
                quantiles = np.quantile(
                    values @ weights.T, quantile_levels, axis=1, method="inverted_cdf"
                )
                limits[batch] = np.clip(quantiles.T, values[:, :1], values[:, -1:])
        return pd.DataFrame(limits, columns=["lower_limit", "upper_limit"])

    samples_df = aggregate_by(
        filter_complete_cases(df, [value_col]),
        keys,
        n="count(*)",
        mean=avg(value_col),
        _values=sort_array(collect_list(col(value_col).cast("double"))),
    ).where(col("n") >= max(min_rows, 1))
    intervals_df = samples_df.withColumn(
        "_limits", compute_confidence_interval("_values")
    )
    return intervals_df.select(*keys, "n", "mean", "_limits.*")
