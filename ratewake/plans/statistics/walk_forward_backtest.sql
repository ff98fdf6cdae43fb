-- uses: regression_rows
WITH points AS (
    SELECT t.year_month || t.symbol AS model, h.x1, h.x2, h.x3, h.y
    FROM (SELECT DISTINCT symbol, year_month FROM regression_rows) t
    JOIN regression_rows h ON h.symbol = t.symbol AND h.year_month < t.year_month
), models AS (
${least_squares}), errors AS (
    SELECT symbol, y - list_dot_product(estimates, [1, x1, x2, x3]) AS error,
           y - mean_y AS baseline_error
    FROM regression_rows JOIN models ON model = year_month || symbol
    WHERE n >= 24
)
SELECT symbol, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       sqrt(avg(baseline_error * baseline_error)) AS baseline_rmse,
       1 - pow(rmse / nullif(baseline_rmse, 0), 2) AS skill
FROM errors
GROUP BY symbol
