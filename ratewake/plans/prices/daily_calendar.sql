-- uses: daily_bars
WITH days AS (
    SELECT symbol,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM daily_bars
    GROUP BY symbol
)
SELECT d.symbol, calendar_date, trade_date IS NOT NULL AS has_bar, close_price,
       last_value(close_price IGNORE NULLS) OVER (PARTITION BY d.symbol ORDER BY calendar_date)
           AS filled_close
FROM days d LEFT JOIN daily_bars b ON b.symbol = d.symbol AND trade_date = calendar_date
