-- The feed with trade_date as a date, null where it is not a real day written yyyy-MM-dd.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND trade_date >= '0001'
         THEN TRY_CAST(trade_date AS DATE) END AS trade_date,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
    CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price)
FROM daily_prices
