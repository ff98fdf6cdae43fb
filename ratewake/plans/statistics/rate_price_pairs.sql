-- uses: merged_analysis
SELECT symbol, feature, target, if(b IS NULL, NULL, a) AS x, if(a IS NULL, NULL, b) AS y
FROM (SELECT *,
             unnest(['avg_close', 'avg_daily_return', 'volatility', 'monthly_change']) AS target,
             unnest([avg_close, avg_daily_return, volatility, monthly_change]) AS b
      FROM (SELECT *,
                   unnest(['policy_rate', 'rate_change', 'basis_points']) AS feature,
                   unnest([policy_rate, rate_change, basis_points::DOUBLE]) AS a
            FROM merged_analysis))
