-- uses: daily_bars, finite_rates
WITH closes AS (
    SELECT *, date_trunc('month', max(trade_date) OVER (PARTITION BY symbol)) AS last_month
    FROM daily_bars
    WHERE close_price IS NOT NULL
), prices AS (
    SELECT symbol, max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close,
           arg_max(close_price, trade_date) FILTER (trade_date < last_month) AS month_base,
           arg_min(close_price, trade_date) FILTER (trade_date >= DATE '2020-01-01') AS base
    FROM closes
    GROUP BY symbol
), markets AS (
    SELECT market,
           list(policy_rate ORDER BY rate_date DESC) FILTER (policy_rate IS NOT NULL) AS latest,
           sum(basis_points) FILTER (change_type IN ('Cut', 'Emergency Cut')
                                     AND year(rate_date) IN (2024, 2025)) AS cuts
    FROM finite_rates
    GROUP BY market
)
SELECT symbol, market, last_date, last_close,
       (last_close - month_base) / nullif(month_base, 0) * 100 AS month_change,
       (last_close - base) / nullif(base, 0) * 100 AS total_return,
       latest[1] AS current_rate, latest[1] - latest[2] AS rate_move,
       coalesce(cuts, 0)::BIGINT AS cut_basis_points, cut_basis_points / 100 AS cut_points
FROM prices LEFT JOIN instruments USING (symbol) LEFT JOIN markets USING (market)
