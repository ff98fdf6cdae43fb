-- uses: daily_bars, merged_analysis, rate_cut_events
WITH steps AS (
    SELECT symbol, trade_date,
           lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) / close_price AS ratio
    FROM daily_bars
    WHERE close_price > 0 AND symbol IN (SELECT symbol FROM merged_analysis)
    QUALIFY ratio IS NOT NULL
), judged AS (
    SELECT s.*, horizon,
           EXISTS (SELECT 1 FROM rate_cut_events c
                   WHERE c.symbol = s.symbol AND trade_date >= rate_date
                     AND trade_date < rate_date + to_months(horizon)) AS held
    FROM steps s, (VALUES (3), (6)) h(horizon)
), grown AS (
    SELECT *, product(if(held, ratio, 1)) OVER w AS timed, product(ratio) OVER w AS kept,
           held AND NOT lag(held, 1, false) OVER w AS buys
    FROM judged WINDOW w AS (PARTITION BY symbol, horizon ORDER BY trade_date)
), fallen AS (
    SELECT *, timed / greatest(max(timed) OVER w, 1) AS timed_share,
           kept / greatest(max(kept) OVER w, 1) AS kept_share
    FROM grown WINDOW w AS (PARTITION BY symbol, horizon ORDER BY trade_date)
)
SELECT symbol, horizon, count(*) AS step_count, count(*) FILTER (held) AS held_steps,
       count(*) FILTER (buys) AS trade_count,
       (arg_max(timed, trade_date) - 1) * 100 AS timed_return,
       (min(timed_share) - 1) * 100 AS timed_drawdown,
       (arg_max(kept, trade_date) - 1) * 100 AS hold_return,
       (min(kept_share) - 1) * 100 AS hold_drawdown
FROM fallen
GROUP BY symbol, horizon
