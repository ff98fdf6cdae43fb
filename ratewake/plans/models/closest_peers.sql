-- uses: monthly_price_change
WITH series AS (
    SELECT symbol, market, sector, year_month, change_pct
    FROM monthly_price_change JOIN instruments USING (symbol)
    WHERE months_apart = 1 AND change_pct IS NOT NULL
), candidates AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n, corr(a.change_pct, b.change_pct) AS r
    FROM series a JOIN series b USING (market, sector, year_month)
    WHERE a.symbol != b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING n >= 24
       AND min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
)
SELECT symbol, peer,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(r, 12) DESC, peer))::INT AS place,
       n, r
FROM candidates
QUALIFY place <= 5
