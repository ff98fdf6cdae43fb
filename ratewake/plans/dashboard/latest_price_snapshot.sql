-- uses: daily_returns
SELECT symbol, trade_date AS last_date, close_price AS last_close,
       lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date,
       prev_close, close_price - prev_close AS change_abs, daily_return AS change_pct
FROM daily_returns
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
