-- uses: daily_bars
SELECT *,
       (close_21 - close_price) / nullif(close_price, 0) * 100 AS return_21,
       (close_63 - close_price) / nullif(close_price, 0) * 100 AS return_63,
       (close_126 - close_price) / nullif(close_price, 0) * 100 AS return_126
FROM (SELECT symbol, trade_date, close_price,
             lead(close_price, 21) OVER w AS close_21,
             lead(close_price, 63) OVER w AS close_63,
             lead(close_price, 126) OVER w AS close_126
      FROM daily_bars
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
