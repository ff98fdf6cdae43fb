-- uses: pearson_pairwise, rate_models, cut_forward_returns, study_headline
WITH compared AS (
    SELECT symbol, unnest(['avg_daily_return', 'volatility', 'monthly_change']) AS measure,
           unnest([a.avg_daily_return, a.volatility, a.monthly_change]) AS l,
           unnest([b.avg_daily_return, b.volatility, b.monthly_change]) AS r
    FROM merged_analysis a JOIN merged_analysis_zero_start b USING (symbol, rate_date)
    UNION ALL
    SELECT symbol, unnest(['return_1m', 'return_3m', 'return_6m']),
           unnest([a.return_1m, a.return_3m, a.return_6m]),
           unnest([b.return_1m, b.return_3m, b.return_6m])
    FROM cut_forward_returns a JOIN cut_forward_returns_day_band b USING (symbol, cut_date)
    UNION ALL
    SELECT symbol, 'r', a.r, b.r
    FROM pearson_pairwise a JOIN pearson_listwise b USING (symbol, feature, target)
    UNION ALL
    SELECT symbol, 'intercept', a.estimates[1], b.estimates[1]
    FROM rate_models a FULL JOIN zero_start_models b USING (symbol)
    UNION ALL
    SELECT DISTINCT symbol, unnest(['return_1m', 'return_3m', 'return_6m', 'intercept']), NULL, NULL
    FROM merged_analysis
)
SELECT symbol, measure, count(l) AS left_count, count(r) AS right_count,
       avg(l) AS left_mean, avg(r) AS right_mean,
       count(*) FILTER ((l IS NULL) != (r IS NULL)) AS one_sided,
       count(*) FILTER (abs(l - r) >= 0.01) AS differing,
       if(max(abs(l - r)) < 1e-9, 0, max(abs(l - r))) AS max_difference,
       one_sided = 0 AND differing = 0 AS agrees
FROM compared
GROUP BY symbol, measure
