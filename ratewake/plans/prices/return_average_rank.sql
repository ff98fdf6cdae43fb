-- uses: daily_returns
SELECT symbol, trade_date, daily_return,
       rank() OVER (ORDER BY daily_return)
           + (count(*) OVER (PARTITION BY daily_return) - 1) / 2 AS overall_rank,
       rank() OVER (PARTITION BY trade_date ORDER BY daily_return)
           + (count(*) OVER (PARTITION BY trade_date, daily_return) - 1) / 2 AS day_rank
FROM daily_returns
WHERE daily_return IS NOT NULL
