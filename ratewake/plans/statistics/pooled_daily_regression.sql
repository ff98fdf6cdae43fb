-- uses: bars_with_policy_rate
WITH points AS (
    SELECT 0 AS model, rate_change AS x1, basis_points::DOUBLE AS x2, policy_rate AS x3,
           daily_return AS y
    FROM bars_with_policy_rate
    WHERE x1 + x2 + x3 + y IS NOT NULL
), terms AS (
    SELECT *, unnest(['intercept', 'rate_change', 'basis_points', 'policy_rate']) AS term,
           unnest(aliased_terms) AS aliased, unnest(estimates) AS estimate,
           unnest(variance_factors) AS factor
    FROM (
${least_squares})
)
SELECT term, aliased, estimate,
       CASE WHEN NOT aliased AND sse > 0 THEN sqrt(sse / (n - model_rank) * factor) END
           AS std_error,
       estimate / std_error AS t_value, n, 1 - sse / nullif(sst, 0) AS r_squared
FROM terms
