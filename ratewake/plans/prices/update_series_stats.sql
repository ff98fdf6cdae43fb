-- uses: dated_feed
SELECT feed_id, symbol, row_number() OVER w AS update_no, close_price,
       (close_price - lag(close_price) OVER w) / nullif(lag(close_price) OVER w, 0) * 100
           AS change_pct,
       avg(close_price) OVER (w ROWS 29 PRECEDING) AS avg_30,
       avg(close_price) OVER (w ROWS UNBOUNDED PRECEDING) AS running_mean
FROM (SELECT DISTINCT feed_id, symbol, trade_date, close_price
      FROM dated_feed
      WHERE trade_date IS NOT NULL AND close_price IS NOT NULL)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date, feed_id)
