-- uses: rate_cut_events
WITH paired AS (
    SELECT s.symbol, trade_date, s.daily_return AS y, i.daily_return AS x
    FROM daily_returns s JOIN daily_returns i USING (trade_date)
    WHERE i.symbol = 'IDX001' AND x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT c.symbol, rate_date AS cut_date, count(x) AS n_before,
           CASE WHEN count(x) >= 30 AND min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
           CASE WHEN count(x) >= 30 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta
    FROM rate_cut_events c
    LEFT JOIN paired p ON p.symbol = c.symbol AND rate_date - trade_date BETWEEN 11 AND 365
    WHERE c.symbol != 'IDX001'
    GROUP BY c.symbol, rate_date
)
SELECT l.*, count(x) AS n_event, sum(y - alpha - beta * x) AS abnormal_return
FROM lines l LEFT JOIN paired p ON p.symbol = l.symbol AND trade_date - cut_date BETWEEN 0 AND 10
GROUP BY ALL
