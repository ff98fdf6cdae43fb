-- uses: cut_forward_returns
SELECT symbol, strftime(cut_date, '%Y%m') AS year_month,
       count(*) AS cut_count,
       min(cut_date) AS first_date,
       max(cut_date) AS last_date,
       sum(basis_points)::BIGINT AS total_basis_points,
       last(policy_rate ORDER BY cut_date) AS policy_rate,
       level_at_cut, return_1m, return_3m, return_6m
FROM cut_forward_returns
GROUP BY ALL
