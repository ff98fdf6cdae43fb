-- uses: rate_price_pairs
SELECT symbol, feature AS x_name, target AS y_name, count(x) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       pow(${guarded_r}, 2) AS r_squared,
       min(x) AS x_min, max(x) AS x_max,
       intercept + slope * x_min AS y_at_min,
       intercept + slope * x_max AS y_at_max
FROM rate_price_pairs
WHERE feature || ' ' || target IN ('rate_change monthly_change', 'policy_rate volatility')
GROUP BY symbol, feature, target
