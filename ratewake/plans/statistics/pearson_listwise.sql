-- uses: merged_analysis_zero_start
WITH merged_analysis AS (
    SELECT * REPLACE (if(complete, policy_rate, NULL) AS policy_rate,
                      if(complete, rate_change, NULL) AS rate_change,
                      if(complete, basis_points, NULL) AS basis_points)
    FROM (SELECT *, policy_rate + rate_change + basis_points + avg_close + avg_daily_return
                    + volatility + monthly_change IS NOT NULL AS complete
          FROM merged_analysis_zero_start)
)
SELECT symbol, feature, target, count(x) AS n, ${guarded_r} AS r
FROM (
${rate_price_pairs})
GROUP BY symbol, feature, target
