-- uses: merged_analysis, monthly_price_change
WITH points AS (
    SELECT m.symbol, delay_months, if(change_pct IS NULL, NULL, rate_change) AS x,
           if(rate_change IS NULL, NULL, change_pct) AS y
    FROM (SELECT *, unnest(range(7))::INT AS delay_months FROM merged_analysis) m
    LEFT JOIN monthly_price_change c
      ON c.symbol = m.symbol AND months_apart = 1
     AND c.year_month = strftime(rate_date + to_months(delay_months), '%Y%m')
)
SELECT symbol, delay_months, count(x) AS n, ${guarded_r} AS r
FROM points
GROUP BY symbol, delay_months
