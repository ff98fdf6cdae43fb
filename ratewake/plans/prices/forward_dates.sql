-- uses: daily_bars
SELECT symbol, trade_date, year_month,
       upper(strftime(trade_date, '%d%b%Y')) AS date_text,
       (date_trunc('month', trade_date) + INTERVAL 1 MONTH)::DATE AS start_1m,
       (date_trunc('month', trade_date) + INTERVAL 3 MONTH)::DATE AS start_3m,
       (date_trunc('month', trade_date) + INTERVAL 6 MONTH)::DATE AS start_6m,
       (trade_date + INTERVAL 1 MONTH)::DATE AS same_day_1m,
       (trade_date + INTERVAL 3 MONTH)::DATE AS same_day_3m,
       (trade_date + INTERVAL 6 MONTH)::DATE AS same_day_6m
FROM daily_bars
