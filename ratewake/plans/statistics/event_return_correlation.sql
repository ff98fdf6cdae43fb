-- uses: returns_by_horizon
WITH points AS (
    SELECT symbol, 'cut_size_return_' || horizon || 'm' AS pair_name,
           abs(basis_points::DOUBLE) AS x, return_pct AS y
    FROM returns_by_horizon
    UNION ALL
    SELECT symbol, 'rate_change_volume', rate_change, total_volume FROM merged_analysis
), wanted AS (
    SELECT DISTINCT symbol, unnest(['cut_size_return_1m', 'cut_size_return_3m',
                                    'cut_size_return_6m', 'rate_change_volume']) AS pair_name
    FROM merged_analysis
)
SELECT symbol, pair_name, count(x) AS n, ${guarded_r} AS r
FROM wanted LEFT JOIN (SELECT * FROM points WHERE x + y IS NOT NULL) USING (symbol, pair_name)
GROUP BY symbol, pair_name
