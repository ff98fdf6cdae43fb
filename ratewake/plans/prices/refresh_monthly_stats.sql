-- uses: apply_price_corrections
WITH daily_bars AS (
    SELECT *, strftime(trade_date, '%Y%m') AS year_month FROM apply_price_corrections
), daily_returns AS (
${daily_returns})
${monthly_price_stats}
