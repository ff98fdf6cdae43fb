-- uses: cut_forward_returns
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(return_6m, 8) DESC, cut_date))::INT
           AS place,
       cut_date, basis_points, level_at_cut, return_6m
FROM cut_forward_returns
WHERE return_6m IS NOT NULL
QUALIFY place <= 3
