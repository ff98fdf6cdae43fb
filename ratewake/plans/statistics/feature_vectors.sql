-- uses: merged_analysis_zero_start
SELECT symbol, rate_date, [rate_change, basis_points::DOUBLE, policy_rate] AS features,
       monthly_change AS label
FROM merged_analysis_zero_start
WHERE rate_change + basis_points + policy_rate + monthly_change IS NOT NULL
