-- uses: rate_cut_events
SELECT symbol, significant_cut, variable,
       count(x) AS n, avg(x) AS mean_value, median(x) AS median_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT symbol, significant_cut,
             unnest(['basis_points', 'avg_daily_return', 'volatility', 'monthly_change'])
                 AS variable,
             unnest([basis_points::DOUBLE, avg_daily_return, volatility, monthly_change]) AS x
      FROM rate_cut_events)
GROUP BY ALL
