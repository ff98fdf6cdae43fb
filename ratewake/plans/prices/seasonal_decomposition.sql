-- uses: trend_cycle
WITH weekdays AS (
    SELECT symbol, dayofweek(calendar_date) AS weekday, avg(filled_close - trend) AS effect
    FROM trend_cycle
    GROUP BY ALL
), centred AS (
    SELECT symbol, weekday,
           CASE WHEN count(effect) OVER w = 7 THEN effect - avg(effect) OVER w END AS seasonal
    FROM weekdays
    WINDOW w AS (PARTITION BY symbol)
)
SELECT t.*, seasonal, filled_close - trend - seasonal AS irregular
FROM trend_cycle t JOIN centred c ON c.symbol = t.symbol AND weekday = dayofweek(calendar_date)
