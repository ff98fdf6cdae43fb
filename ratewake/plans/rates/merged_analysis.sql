-- uses: monthly_price_stats, finite_rates
WITH observed AS (
    SELECT symbol, rate_date, market, year_month, policy_rate, rate_change, change_type,
           basis_points, avg_close, avg_daily_return, volatility, min_close, max_close,
           total_volume, trading_days,
           (avg_close - lag(avg_close) OVER w) / nullif(lag(avg_close) OVER w, 0) * 100
               AS monthly_change
    FROM (SELECT DISTINCT symbol FROM monthly_price_stats)
    JOIN instruments USING (symbol)
    JOIN finite_rates USING (market)
    LEFT JOIN monthly_price_stats USING (symbol, year_month)
    WINDOW w AS (PARTITION BY symbol ORDER BY rate_date, rate_id)
)
SELECT * REPLACE (if(abs(monthly_change) < 1e-9, 0, monthly_change) AS monthly_change)
FROM observed
