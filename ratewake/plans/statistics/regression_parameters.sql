-- uses: rate_models
WITH terms AS (
    SELECT symbol, sse, n - model_rank AS df,
           unnest(['intercept', 'rate_change', 'basis_points', 'policy_rate']) AS term,
           unnest(aliased_terms) AS aliased, unnest(estimates) AS estimate,
           unnest(variance_factors) AS factor
    FROM rate_models
), tested AS (
    SELECT *, CASE WHEN NOT aliased AND sse > 0 THEN sqrt(sse / df * factor) END AS std_error,
           estimate / std_error AS t_value,
           df / (df + t_value * t_value) AS x, df / 2 AS a, 0.5::DOUBLE AS b
    FROM terms
)
SELECT *,
       repeat('*', (p_value < 0.001)::INT + (p_value < 0.01)::INT + (p_value < 0.05)::INT) AS stars
FROM (SELECT symbol, term, aliased, estimate, std_error, t_value, ${incomplete_beta} AS p_value
      FROM tested)
