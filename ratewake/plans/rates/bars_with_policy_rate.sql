-- uses: daily_returns, finite_rates
WITH listed AS (
    SELECT symbol, trade_date, daily_return, market, sector
    FROM daily_returns LEFT JOIN instruments USING (symbol)
), cuts AS (
    SELECT market, rate_date AS cut_date FROM finite_rates
    WHERE change_type IN ('Cut', 'Emergency Cut')
)
SELECT b.*, rate_date, policy_rate, rate_change, change_type, basis_points,
       (trade_date - cut_date)::INT AS days_since_cut,
       date_diff('month', cut_date, trade_date)::INT AS months_since_cut
FROM listed b
ASOF LEFT JOIN finite_rates r ON r.market = b.market AND rate_date <= trade_date
ASOF LEFT JOIN cuts c ON c.market = b.market AND cut_date <= trade_date
