-- uses: daily_bars
SELECT row_number() OVER (ORDER BY trade_date, symbol) AS row_no,
       trade_date, symbol, open_price, high_price, low_price, close_price, volume
FROM daily_bars
