-- uses: rate_cut_events
WITH measured AS (
    SELECT c.symbol, cut_date, horizon,
           max(trade_date) FILTER (trade_date <= cut_date) AS base_date,
           arg_max(close_price, trade_date) FILTER (trade_date <= cut_date) AS close_at_cut,
           count(*) FILTER (trade_date - cut_date BETWEEN 28 * horizon AND 35 * horizon)
               AS band_bars,
           avg(close_price) FILTER (trade_date - cut_date BETWEEN 28 * horizon AND 35 * horizon)
               AS close_later,
           (close_later - close_at_cut) / nullif(close_at_cut, 0) * 100 AS return_pct
    FROM (SELECT symbol, rate_date AS cut_date, unnest([1, 3, 6]) AS horizon FROM rate_cut_events) c
    LEFT JOIN daily_bars b ON b.symbol = c.symbol AND close_price IS NOT NULL
    GROUP BY c.symbol, cut_date, horizon
)
SELECT * REPLACE (if(abs(return_pct) < 1e-9, 0, return_pct) AS return_pct) FROM measured
