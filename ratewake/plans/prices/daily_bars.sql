-- uses: bars_in_force
SELECT symbol, trade_date, strftime(trade_date, '%Y%m') AS year_month,
       open_price, high_price, low_price, close_price, volume
FROM bars_in_force
