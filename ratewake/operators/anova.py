"""One-way analysis of variance and Tukey-Kramer comparisons, for groups of unequal size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, size, var_pop

from ratewake.functions.columns import quoted
from ratewake.functions.distributions import f_upper_tail, studentized_range_quantile
from ratewake.functions.numbers import snap_to_zero
from ratewake.operators.rows import filter_complete_cases, add_columns, aggregate_by

# A sum of squares below this threshold is treated as rounding error.
SUM_OF_SQUARES_EPSILON = 1e-18


def anova(
    df: DataFrame, response: str, factor: str, keys: Sequence[str] = ()
) -> DataFrame:
    """For each key, test whether the mean ``response`` differs between the levels of ``factor``."""
    key_window = Window.partitionBy(*keys)
    grand_mean = expr("sum(size * mean)").over(key_window) / F.sum("size").over(
        key_window
    )
    ss_between = expr("IF(count(*) = 1, 0D, sum(size * pow(mean - grand_mean, 2)))")
    totals = aggregate_by(
        _level_moments(df, response, factor, keys).withColumn("grand_mean", grand_mean),
        keys,
        n="sum(size)",
        group_count="count(*)",
        df_between="count(*) - 1",
        df_within="sum(size) - count(*)",
        ss_between=snap_to_zero(ss_between, SUM_OF_SQUARES_EPSILON),
        ss_within=snap_to_zero(F.sum("squares"), SUM_OF_SQUARES_EPSILON),
    )
    anova_table = add_columns(
        totals.filter("group_count > 0"),
        ms_between="try_divide(ss_between, df_between)",
        ms_within="try_divide(ss_within, df_within)",
        f_value="try_divide(ms_between, ms_within)",
    )
    return anova_table.withColumn(
        "p_value", f_upper_tail("f_value", "df_between", "df_within")
    )


def tukey_hsd(
    df: DataFrame,
    response: str,
    factor: str,
    keys: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Compare level means pairwise per key, with simultaneous confidence limits (Kramer 1956).

    Rows are first aggregated to one per level, so only the factor's few levels are paired. The
    critical value is computed once per key, before pairing.
    """
    pooled = aggregate_by(
        _level_moments(df, response, factor, keys),
        keys,
        levels="sort_array(collect_list(struct(level, size, mean)))",
        df_within="sum(size - 1)",
        ss_within=snap_to_zero(F.sum("squares"), SUM_OF_SQUARES_EPSILON),
    ).withColumn(
        "q_critical", studentized_range_quantile(1 - alpha, size("levels"), "df_within")
    )
    pairs = (
        pooled.selectExpr("*", "posexplode(levels) AS (place, a)")
        .selectExpr("*", "explode(slice(levels, place + 2, size(levels))) AS b")
        .selectExpr(
            *map(quoted, keys),
            "a.level AS level_a",
            "b.level AS level_b",
            "a.size AS n_a",
            "b.size AS n_b",
            "a.mean - b.mean AS mean_difference",
            "sqrt(try_divide(ss_within, df_within) / 2 * (1 / n_a + 1 / n_b)) AS std_error",
            "q_critical",
        )
    )
    return add_columns(
        pairs,
        lower_limit="mean_difference - q_critical * std_error",
        upper_limit="mean_difference + q_critical * std_error",
        significant="lower_limit > 0 OR upper_limit < 0",
    )


def _level_moments(
    df: DataFrame, response: str, factor: str, keys: Sequence[str]
) -> DataFrame:
    return aggregate_by(
        filter_complete_cases(df, [response]).filter(isnotnull(factor)),
        [*keys, col(factor).alias("level")],
        size="count(*)",
        mean=avg(response),
        squares=var_pop(response) * count("*"),
    )
