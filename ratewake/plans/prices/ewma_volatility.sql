-- uses: daily_returns
WITH RECURSIVE numbered AS (
    SELECT symbol, trade_date, daily_return,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS step
    FROM daily_returns
    WHERE daily_return IS NOT NULL
), smoothed AS (
    SELECT *, daily_return * daily_return AS variance FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, 0.94::DOUBLE * s.variance + 0.06::DOUBLE * n.daily_return * n.daily_return
    FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.step = s.step + 1
)
SELECT symbol, trade_date, daily_return, sqrt(variance) AS ewma_volatility FROM smoothed
