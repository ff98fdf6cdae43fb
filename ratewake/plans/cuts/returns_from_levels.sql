-- The table levels with the return at each horizon.
SELECT * REPLACE (if(abs(return_1m) < 1e-9, 0, return_1m) AS return_1m,
                  if(abs(return_3m) < 1e-9, 0, return_3m) AS return_3m,
                  if(abs(return_6m) < 1e-9, 0, return_6m) AS return_6m)
FROM (SELECT *,
             (level_1m - level_at_cut) / nullif(level_at_cut, 0) * 100 AS return_1m,
             (level_3m - level_at_cut) / nullif(level_at_cut, 0) * 100 AS return_3m,
             (level_6m - level_at_cut) / nullif(level_at_cut, 0) * 100 AS return_6m
      FROM levels)
