-- uses: returns_by_horizon
SELECT symbol, horizon,
       count(*) AS cut_count,
       count(return_pct) AS n,
       avg(return_pct) AS mean_return,
       count(*) FILTER (return_pct > 1e-9) AS positive_count,
       positive_count / nullif(n, 0) AS share_positive
FROM returns_by_horizon
GROUP BY symbol, horizon
