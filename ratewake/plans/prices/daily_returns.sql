-- uses: daily_bars
SELECT *, (close_price - prev_close) / nullif(prev_close, 0) * 100 AS daily_return
FROM (SELECT symbol, trade_date, close_price,
             lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
      FROM daily_bars)
