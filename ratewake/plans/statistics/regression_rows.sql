-- uses: merged_analysis
SELECT symbol, rate_date, year_month,
       rate_change AS x1, basis_points::DOUBLE AS x2, policy_rate AS x3, monthly_change AS y
FROM merged_analysis
WHERE x1 + x2 + x3 + y IS NOT NULL
