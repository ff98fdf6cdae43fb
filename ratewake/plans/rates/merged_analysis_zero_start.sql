-- uses: merged_analysis, daily_returns
WITH filled AS (
    SELECT symbol, strftime(trade_date, '%Y%m') AS year_month,
           avg(if(prev_close IS NULL, 0, daily_return)) AS filled_mean,
           stddev_samp(if(prev_close IS NULL, 0, daily_return)) AS filled_deviation
    FROM daily_returns
    GROUP BY ALL
)
SELECT m.* REPLACE (
    filled_mean AS avg_daily_return,
    filled_deviation AS volatility,
    if(lag(avg_close) OVER (PARTITION BY m.symbol ORDER BY rate_date) IS NULL, 0, monthly_change)
        AS monthly_change)
FROM merged_analysis m LEFT JOIN filled f ON f.symbol = m.symbol AND f.year_month = m.year_month
