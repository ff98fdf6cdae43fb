-- uses: daily_bars, import_price_files
WITH days AS (
    SELECT symbol, year_month IS NOT NULL AS in_feed, file_name IS NOT NULL AS in_files,
           b.close_price AS feed_close, f.close_price AS file_close,
           round(abs(b.close_price - f.close_price), 6) AS difference
    FROM daily_bars b FULL JOIN import_price_files f USING (symbol, trade_date)
)
SELECT symbol,
       count(*) FILTER (NOT in_files) AS feed_only,
       count(*) FILTER (NOT in_feed) AS file_only,
       count(*) FILTER (in_feed AND in_files) AS matched,
       count(*) FILTER (in_feed AND in_files AND (feed_close IS NULL) != (file_close IS NULL))
           AS null_mismatches,
       count(*) FILTER (difference >= 0.01) AS differing,
       max(difference) AS max_difference,
       avg(feed_close) AS feed_mean,
       avg(file_close) AS file_mean
FROM days
GROUP BY symbol
