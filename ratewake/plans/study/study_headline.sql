-- uses: pearson_listwise, zero_start_models, cut_forward_returns_day_band
SELECT symbol, cut_count, r AS pearson_r, 1 - sse / nullif(sst, 0) AS r_squared, mean_return_1m
FROM (SELECT symbol, count(*) FILTER (change_type IN ('Cut', 'Emergency Cut')) AS cut_count
      FROM merged_analysis_zero_start GROUP BY symbol)
JOIN pearson_listwise USING (symbol)
LEFT JOIN zero_start_models USING (symbol)
LEFT JOIN (SELECT symbol, avg(return_1m) AS mean_return_1m
           FROM cut_forward_returns_day_band GROUP BY symbol) USING (symbol)
WHERE feature = 'rate_change' AND target = 'monthly_change'
