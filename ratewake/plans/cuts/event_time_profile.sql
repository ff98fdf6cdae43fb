-- uses: rate_cut_events
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_no
    FROM daily_returns
), starts AS (
    SELECT c.symbol, market, rate_date, min(bar_no) AS day_zero
    FROM rate_cut_events c
    JOIN numbered b ON b.symbol = c.symbol AND trade_date - rate_date BETWEEN 0 AND 7
    GROUP BY ALL
), profile AS (
    SELECT market, (bar_no - day_zero)::INT AS day_offset, count(*) AS n,
           avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return
    FROM starts s JOIN numbered b ON b.symbol = s.symbol AND bar_no - day_zero BETWEEN -10 AND 20
    WHERE daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(mean_return) OVER (PARTITION BY market ORDER BY day_offset) AS cumulative_mean
FROM profile
