-- uses: rate_cut_events
WITH periods AS (
    SELECT c.symbol, rate_date AS cut_date, trade_date, close_price,
           max(close_price) OVER (PARTITION BY c.symbol, rate_date ORDER BY trade_date) AS peak
    FROM rate_cut_events c
    JOIN daily_bars b
      ON b.symbol = c.symbol AND trade_date BETWEEN rate_date AND rate_date + INTERVAL 6 MONTH
    WHERE close_price > 0
)
SELECT symbol, cut_date, count(*) AS bar_count,
       min((close_price - peak) / peak * 100) AS max_drawdown,
       min(close_price) AS lowest_close,
       first(trade_date ORDER BY close_price, trade_date) AS lowest_date
FROM periods
GROUP BY symbol, cut_date
