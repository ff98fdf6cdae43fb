-- uses: rate_models
WITH scenarios AS (
    SELECT symbol, unnest([-50, -25, 0, 25, 50]) AS shock,
           arg_max(policy_rate, rate_date) FILTER (policy_rate IS NOT NULL) AS current_rate
    FROM merged_analysis
    GROUP BY symbol
    HAVING current_rate IS NOT NULL
), predicted AS (
    SELECT symbol, shock AS shock_basis_points, current_rate,
           list_dot_product(estimates, [1, shock / 100, shock, current_rate + shock / 100])
               AS predicted_change
    FROM scenarios JOIN rate_models USING (symbol)
)
SELECT *, predicted_change - max(predicted_change) FILTER (shock_basis_points = 0)
                                 OVER (PARTITION BY symbol) AS effect
FROM predicted
