-- uses: rate_cut_events
WITH levels AS (
    SELECT symbol, strptime(year_month, '%Y%m')::DATE AS month, avg_close AS level
    FROM monthly_price_stats
    WHERE avg_close IS NOT NULL
), summits AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM levels n WHERE n.symbol = l.symbol AND n.month > l.month)
                  AS is_last
    FROM levels l
    WHERE NOT EXISTS (SELECT 1 FROM levels n
                      WHERE n.symbol = l.symbol AND n.month = l.month + INTERVAL 1 MONTH
                        AND n.level - l.level > 1e-9)
)
SELECT c.symbol, rate_date AS cut_date,
       date_diff('month', rate_date, month)::INT AS rally_months,
       (level - avg_close) / nullif(avg_close, 0) * 100 AS rally_return,
       is_last AS still_open
FROM rate_cut_events c
LEFT JOIN summits s
  ON s.symbol = c.symbol AND avg_close IS NOT NULL AND month >= date_trunc('month', rate_date)
QUALIFY row_number() OVER (PARTITION BY c.symbol, rate_date ORDER BY month) = 1
