-- uses: rate_cut_events
WITH steps AS (
    SELECT c.symbol, c.volatility AS at_cut, m.volatility AS next_month,
           (m.volatility - c.volatility) / nullif(c.volatility, 0) * 100 AS change_pct
    FROM rate_cut_events c
    LEFT JOIN monthly_price_stats m
      ON m.symbol = c.symbol AND m.year_month = strftime(rate_date + INTERVAL 1 MONTH, '%Y%m')
    WHERE abs(basis_points::BIGINT) > 50
)
SELECT symbol, count(*) AS cut_count, count(change_pct) AS n,
       avg(at_cut) FILTER (change_pct IS NOT NULL) AS mean_before,
       avg(next_month) FILTER (change_pct IS NOT NULL) AS mean_after,
       avg(change_pct) AS mean_change_pct
FROM steps
GROUP BY symbol
