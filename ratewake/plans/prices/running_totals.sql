-- uses: daily_bars
SELECT symbol, trade_date,
       count(*) OVER w AS bar_no,
       count(close_price) OVER w AS close_count,
       sum(close_price) OVER w AS close_sum,
       avg(close_price) OVER w AS close_mean,
       (sum(volume) OVER w)::BIGINT AS volume_sum
FROM daily_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
