-- uses: bars_in_force
WITH last_corrections AS (
    SELECT * FROM price_corrections
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY correction_id DESC) = 1
)
SELECT * EXCLUDE (feed_id), 'feed' AS origin
FROM bars_in_force ANTI JOIN last_corrections USING (symbol, trade_date)
UNION ALL
SELECT symbol, trade_date,
       CASE WHEN isfinite(c.open_price) THEN c.open_price END,
       CASE WHEN isfinite(c.high_price) THEN c.high_price END,
       CASE WHEN isfinite(c.low_price) THEN c.low_price END,
       CASE WHEN isfinite(c.close_price) THEN c.close_price END,
       c.volume,
       if(feed_id IS NULL, 'inserted', 'updated')
FROM last_corrections c LEFT JOIN bars_in_force USING (symbol, trade_date)
WHERE NOT is_delete
