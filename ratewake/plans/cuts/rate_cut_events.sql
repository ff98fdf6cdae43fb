-- uses: merged_analysis
SELECT symbol, rate_date, market, change_type, policy_rate, basis_points, avg_close,
       avg_daily_return, volatility, monthly_change,
       if(abs(basis_points::BIGINT) >= 25, 1, 0) AS significant_cut
FROM merged_analysis
WHERE change_type IN ('Cut', 'Emergency Cut')
