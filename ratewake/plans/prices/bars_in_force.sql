-- uses: dated_feed
SELECT symbol, trade_date, feed_id, open_price, high_price, low_price, close_price, volume
FROM dated_feed
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY feed_id DESC) = 1
