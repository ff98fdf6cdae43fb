-- uses: monthly_price_stats
SELECT *,
       if(volatility IS NULL, 0, (volatility - symbol_mean) / nullif(symbol_mean, 0) * 100)
           AS symbol_score,
       if(volatility IS NULL, 0, (volatility - overall_mean) / nullif(overall_mean, 0) * 100)
           AS overall_score
FROM (SELECT symbol, year_month, volatility,
             avg(volatility) OVER (PARTITION BY symbol) AS symbol_mean,
             avg(volatility) OVER () AS overall_mean
      FROM monthly_price_stats)
