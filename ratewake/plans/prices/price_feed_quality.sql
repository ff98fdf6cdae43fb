-- uses: dated_feed, daily_bars
SELECT (SELECT count(*) FROM dated_feed) AS raw_rows,
       (SELECT count(*) - count(DISTINCT feed_id) FROM dated_feed) AS repeated_rows,
       (SELECT count(DISTINCT feed_id) FROM dated_feed WHERE trade_date IS NULL) AS bad_date_rows,
       (SELECT count(DISTINCT feed_id) FROM dated_feed WHERE trade_date IS NOT NULL) - count(*)
           AS superseded_rows,
       count(*) AS bar_count,
       count(DISTINCT symbol) AS symbol_count,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       avg(close_price) AS mean_close,
       count(*) FILTER (close_price IS NULL) AS null_closes,
       count(*) FILTER (close_price <= 0) AS nonpositive_closes,
       count(*) FILTER (high_price < low_price) AS inverted_ranges,
       count(*) FILTER (volume < 0) AS negative_volumes,
       count(*) FILTER (gap > 7) AS long_gaps
FROM (SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
      FROM daily_bars)
