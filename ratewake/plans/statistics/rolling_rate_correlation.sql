-- uses: merged_analysis
WITH numbered AS (
    SELECT symbol, rate_date, rate_change, monthly_change,
           row_number() OVER (PARTITION BY symbol ORDER BY rate_date) AS step
    FROM merged_analysis
), spans AS (
    SELECT a.symbol, a.rate_date, b.rate_change AS x, b.monthly_change AS y
    FROM numbered a
    LEFT JOIN numbered b ON b.symbol = a.symbol AND a.step - b.step BETWEEN 0 AND 23
                        AND b.rate_change + b.monthly_change IS NOT NULL
)
SELECT symbol, rate_date, count(x) AS n,
       CASE WHEN n >= 12 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN n >= 12 THEN ${guarded_r} END AS r
FROM spans
GROUP BY symbol, rate_date
