-- uses: merged_analysis_zero_start
WITH vectors AS (
    SELECT market, [policy_rate, rate_change, basis_points::DOUBLE, avg_close, avg_daily_return,
                    volatility, monthly_change] AS v
    FROM merged_analysis_zero_start
    WHERE list_count(v) = 7
), entries AS (
    SELECT market, i, j, count(*) AS n, ${guarded_r} AS r
    FROM (SELECT *, generate_subscripts(v, 1) AS j, unnest(v) AS y
          FROM (SELECT *, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM vectors))
    GROUP BY market, i, j
)
SELECT market,
       ['policy_rate', 'rate_change', 'basis_points', 'avg_close', 'avg_daily_return',
        'volatility', 'monthly_change'][i] AS variable,
       n, r[1] AS policy_rate, r[2] AS rate_change, r[3] AS basis_points, r[4] AS avg_close,
       r[5] AS avg_daily_return, r[6] AS volatility, r[7] AS monthly_change
FROM (SELECT market, i, n, list(r ORDER BY j) AS r FROM entries GROUP BY ALL)
