-- uses: daily_bars
SELECT symbol, trade_date, close_price,
       avg(close_price) OVER last_bars AS avg_30_bars,
       count(close_price) OVER last_bars AS n_30_bars,
       avg(close_price) OVER last_days AS avg_30_days,
       count(close_price) OVER last_days AS n_30_days
FROM daily_bars
WINDOW last_bars AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING),
       last_days AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 29 DAY PRECEDING)
