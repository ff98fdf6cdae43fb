-- uses: rate_price_pairs
WITH ranked AS (
    SELECT symbol, feature, target,
           if(x IS NULL, NULL, (rank() OVER by_x + count(x) OVER by_x) / 2) AS x,
           if(y IS NULL, NULL, (rank() OVER by_y + count(y) OVER by_y) / 2) AS y
    FROM rate_price_pairs
    WINDOW by_x AS (PARTITION BY symbol, feature, target ORDER BY round(x, 8) NULLS LAST),
           by_y AS (PARTITION BY symbol, feature, target ORDER BY round(y, 8) NULLS LAST)
)
SELECT * FROM (WITH rate_price_pairs AS (SELECT * FROM ranked) SELECT * FROM (
${pearson_pairwise}))
