-- uses: returns_by_horizon
SELECT market, cut_date, horizon,
       count(return_pct) AS n, sum(return_pct) AS sum_return, avg(return_pct) AS mean_return
FROM returns_by_horizon JOIN instruments USING (symbol)
GROUP BY ALL
