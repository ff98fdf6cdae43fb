-- uses: daily_bars, finite_rates
WITH closes AS (
    SELECT symbol, date_trunc('quarter', trade_date)::DATE AS quarter_start, trade_date, close_price
    FROM daily_bars
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, quarter_start ORDER BY trade_date) = 1
), rates AS (
    SELECT market, date_trunc('quarter', rate_date)::DATE AS quarter_start,
           arg_min(policy_rate, rate_date) AS policy_rate
    FROM finite_rates
    WHERE policy_rate IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, policy_rate
FROM closes c LEFT JOIN instruments USING (symbol) LEFT JOIN rates USING (market, quarter_start)
