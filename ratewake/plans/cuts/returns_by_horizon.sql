-- uses: cut_forward_returns
SELECT symbol, cut_date, basis_points,
       unnest([1, 3, 6]) AS horizon, unnest([return_1m, return_3m, return_6m]) AS return_pct
FROM cut_forward_returns
