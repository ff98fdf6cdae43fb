-- uses: regression_rows
WITH points AS (SELECT symbol AS model, * FROM regression_rows)
SELECT model AS symbol, * EXCLUDE (model) FROM (
${least_squares})
