-- uses: daily_bars, daily_returns
SELECT symbol, year_month,
       CASE WHEN min(b.close_price) = max(b.close_price) THEN min(b.close_price)
            ELSE avg(b.close_price) END AS avg_close,
       avg(daily_return) AS avg_daily_return,
       stddev_samp(daily_return) AS volatility,
       min(b.close_price) AS min_close,
       max(b.close_price) AS max_close,
       sum(volume)::BIGINT AS total_volume,
       count(*) AS trading_days
FROM daily_bars b JOIN daily_returns USING (symbol, trade_date)
GROUP BY symbol, year_month
