-- uses: rate_cut_events
WITH levels AS (
    SELECT c.symbol, c.rate_date AS cut_date, c.policy_rate, c.basis_points,
           c.avg_close AS level_at_cut,
           max(m.avg_close) FILTER (m.rate_date = c.rate_date + INTERVAL 1 MONTH) AS level_1m,
           max(m.avg_close) FILTER (m.rate_date = c.rate_date + INTERVAL 3 MONTH) AS level_3m,
           max(m.avg_close) FILTER (m.rate_date = c.rate_date + INTERVAL 6 MONTH) AS level_6m
    FROM rate_cut_events c JOIN merged_analysis m ON m.symbol = c.symbol
    GROUP BY ALL
)
${returns_from_levels}
