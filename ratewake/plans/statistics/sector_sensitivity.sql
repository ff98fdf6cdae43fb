-- uses: merged_analysis
WITH points AS (
    SELECT symbol, sector, rate_change AS x, monthly_change AS y
    FROM merged_analysis JOIN instruments USING (symbol)
    WHERE x + y IS NOT NULL
), sectors AS (
    SELECT sector, count(DISTINCT symbol) AS symbol_count, count(*) AS n, ${guarded_r} AS r,
           (SELECT ${guarded_r} FROM points) AS pooled_r
    FROM points
    WHERE sector IS NOT NULL
    GROUP BY sector
)
SELECT *, r / nullif(pooled_r, 0) AS ratio FROM sectors
