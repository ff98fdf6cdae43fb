-- uses: rate_cut_events
WITH levels AS (
    SELECT c.symbol, c.rate_date AS cut_date, c.policy_rate, c.basis_points,
           c.avg_close AS level_at_cut,
           max(m.avg_close) FILTER (date_diff('month', c.rate_date, m.rate_date) = 1) AS level_1m,
           max(m.avg_close) FILTER (date_diff('month', c.rate_date, m.rate_date) = 3) AS level_3m,
           max(m.avg_close) FILTER (date_diff('month', c.rate_date, m.rate_date) = 6) AS level_6m
    FROM rate_cut_events c
    LEFT JOIN merged_analysis m ON m.symbol = c.symbol AND day(m.rate_date) = 1
    GROUP BY ALL
)
${returns_from_levels}
