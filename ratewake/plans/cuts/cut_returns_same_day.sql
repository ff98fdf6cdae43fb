-- uses: rate_cut_events
WITH targets AS (
    SELECT *, (cut_date + to_months(horizon))::DATE AS target_date
    FROM (SELECT symbol, rate_date AS cut_date, unnest([1, 3, 6]) AS horizon FROM rate_cut_events)
)
SELECT t.*, a.close_price AS close_at_cut, b.close_price AS close_later,
       (close_later - close_at_cut) / nullif(close_at_cut, 0) * 100 AS return_pct
FROM targets t
LEFT JOIN daily_bars a ON a.symbol = t.symbol AND a.trade_date = cut_date
LEFT JOIN daily_bars b ON b.symbol = t.symbol AND b.trade_date = target_date
