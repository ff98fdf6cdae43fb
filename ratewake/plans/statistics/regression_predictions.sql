-- uses: rate_models
SELECT symbol, rate_date, y AS monthly_change,
       if(abs(fitted) <= 1e-9, 0, fitted) AS predicted_change,
       if(abs(y - fitted) <= 1e-9, 0, y - fitted) AS residual
FROM (SELECT *, list_dot_product(estimates, [1, x1, x2, x3]) AS fitted
      FROM regression_rows JOIN rate_models USING (symbol))
