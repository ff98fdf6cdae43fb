-- uses: dated_feed
SELECT sent_date, count(*) AS row_count,
       count(*) FILTER (trade_date IS NULL) AS bad_date_count,
       count(*) FILTER (sent_date - trade_date > 1) AS late_count,
       max(sent_date - trade_date)::INT AS max_delay_days
FROM (SELECT DISTINCT feed_id, sent_at::DATE AS sent_date, trade_date FROM dated_feed)
GROUP BY sent_date
