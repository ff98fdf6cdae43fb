-- uses: rate_cut_events
WITH levels AS (
    SELECT c.symbol, c.rate_date AS cut_date, c.policy_rate, c.basis_points,
           c.avg_close AS level_at_cut,
           avg(m.avg_close) FILTER (m.rate_date - c.rate_date BETWEEN 28 AND 35) AS level_1m,
           avg(m.avg_close) FILTER (m.rate_date - c.rate_date BETWEEN 84 AND 105) AS level_3m,
           avg(m.avg_close) FILTER (m.rate_date - c.rate_date BETWEEN 168 AND 210) AS level_6m
    FROM rate_cut_events c JOIN merged_analysis m ON m.symbol = c.symbol
    GROUP BY ALL
)
${returns_from_levels}
