-- uses: daily_returns
SELECT (row_number() OVER (ORDER BY round(abs(daily_return), 8) DESC, trade_date, symbol))::INT
           AS place,
       symbol, trade_date, prev_close, close_price, daily_return
FROM daily_returns
WHERE daily_return IS NOT NULL
QUALIFY place <= 100
