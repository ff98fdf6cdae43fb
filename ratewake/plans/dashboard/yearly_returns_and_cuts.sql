-- uses: daily_bars
WITH years AS (
    SELECT symbol, year(trade_date)::INT AS year,
           min(trade_date) AS first_date, max(trade_date) AS last_date,
           arg_min(close_price, trade_date) AS first_close,
           arg_max(close_price, trade_date) AS last_close
    FROM daily_bars
    WHERE close_price IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT market, year(rate_date) AS year, sum(basis_points) AS total
    FROM policy_rates
    WHERE change_type IN ('Cut', 'Emergency Cut')
    GROUP BY ALL
)
SELECT y.*, (last_close - first_close) / nullif(first_close, 0) * 100 AS total_return, market,
       coalesce(total, 0)::BIGINT AS cut_basis_points, cut_basis_points / 100 AS cut_points
FROM years y LEFT JOIN instruments USING (symbol) LEFT JOIN cuts USING (market, year)
