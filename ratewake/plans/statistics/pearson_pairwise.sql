-- uses: rate_price_pairs
WITH correlations AS (
    SELECT symbol, feature, target, count(x) AS n, ${guarded_r} AS r
    FROM rate_price_pairs
    GROUP BY symbol, feature, target
)
SELECT symbol, feature, target, n, r,
       CASE WHEN n < 3 THEN NULL WHEN 1 - abs(r) <= 1e-12 THEN 0 ELSE ${incomplete_beta} END
           AS p_value
FROM (SELECT *, 1 - r * r AS x, (n - 2) / 2 AS a, 0.5::DOUBLE AS b FROM correlations)
