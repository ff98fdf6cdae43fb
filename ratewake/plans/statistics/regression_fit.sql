-- uses: rate_models
WITH fits AS (
    SELECT symbol, n, model_rank,
           1 - sse / nullif(sst, 0) AS r_squared,
           1 - (1 - r_squared) * (n - 1) / nullif(n - model_rank, 0) AS adj_r_squared,
           sqrt(sse / n) AS rmse,
           sqrt(sse / nullif(n - model_rank, 0)) AS residual_std_error,
           mae,
           (sst - sse) / nullif(model_rank - 1, 0) / nullif(sse / nullif(n - model_rank, 0), 0)
               AS f_value,
           (n - model_rank) / 2 AS a, (model_rank - 1) / 2 AS b, a / (a + b * f_value) AS x
    FROM rate_models
)
SELECT * EXCLUDE (x, a, b), ${incomplete_beta} AS p_value FROM fits
