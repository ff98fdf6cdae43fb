-- uses: daily_bars
WITH closes AS (
    SELECT market, symbol, trade_date, close_price,
           dense_rank() OVER (PARTITION BY market ORDER BY trade_date) AS day_no
    FROM daily_bars JOIN instruments USING (symbol)
    WHERE close_price > 0 AND market IS NOT NULL AND symbol != 'IDX001'
), days AS (
    SELECT now.market, now.trade_date, count(earlier.symbol) AS member_count,
           geomean(now.close_price / earlier.close_price) AS factor
    FROM closes now
    LEFT JOIN closes earlier ON earlier.symbol = now.symbol AND earlier.day_no = now.day_no - 1
    GROUP BY ALL
)
SELECT market, trade_date, member_count, (factor - 1) * 100 AS index_return,
       100 * product(coalesce(factor, 1)) OVER (PARTITION BY market ORDER BY trade_date)
           AS index_level
FROM days
