-- uses: revised_rates, monthly_price_stats
WITH policy_rates AS (SELECT * FROM revised_rates), finite_rates AS (
${finite_rates}), merged AS (
${merged_analysis})
SELECT symbol, rate_date, market, m.policy_rate, m.rate_change, m.change_type, m.basis_points,
       avg_close, monthly_change, origin
FROM merged m JOIN revised_rates USING (market, rate_date)
