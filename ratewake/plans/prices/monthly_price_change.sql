-- uses: monthly_price_stats
WITH steps AS (
    SELECT symbol, year_month, avg_close,
           lag(avg_close) OVER w AS prev_avg_close,
           date_diff('month', strptime(lag(year_month) OVER w, '%Y%m'),
                     strptime(year_month, '%Y%m'))::INT AS months_apart,
           (avg_close - prev_avg_close) / nullif(prev_avg_close, 0) * 100 AS change_pct
    FROM monthly_price_stats
    WINDOW w AS (PARTITION BY symbol ORDER BY year_month)
)
SELECT * REPLACE (if(abs(change_pct) < 1e-9, 0, change_pct) AS change_pct) FROM steps
