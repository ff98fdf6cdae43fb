-- uses: daily_calendar
SELECT symbol, calendar_date, filled_close,
       CASE WHEN count(filled_close) OVER w = 7 THEN avg(filled_close) OVER w END AS trend
FROM daily_calendar
WINDOW w AS (PARTITION BY symbol ORDER BY calendar_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
