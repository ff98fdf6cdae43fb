-- uses: merged_analysis_zero_start
SELECT symbol, if(abs(basis_points::BIGINT) >= 25, 1, 0) AS significant_cut,
       count(*) AS n,
       avg(basis_points) AS mean_basis_points,
       avg(avg_daily_return) AS mean_return,
       avg(volatility) AS mean_volatility,
       avg(monthly_change) AS mean_monthly_change,
       stddev_samp(basis_points) AS std_basis_points
FROM merged_analysis_zero_start
WHERE change_type IN ('Cut', 'Emergency Cut')
GROUP BY ALL
