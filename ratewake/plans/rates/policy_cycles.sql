-- uses: merged_analysis
WITH moves AS (
    SELECT *, if(change_type = 'Hike', 'hike', 'cut') AS direction
    FROM merged_analysis
    WHERE change_type IN ('Cut', 'Emergency Cut', 'Hike')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY rate_date)
              - row_number() OVER (PARTITION BY symbol, direction ORDER BY rate_date) AS island
    FROM moves
)
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY min(rate_date)))::INT AS cycle_no,
       direction,
       min(rate_date) AS start_date,
       max(rate_date) AS end_date,
       count(*) AS move_count,
       sum(basis_points)::BIGINT AS total_basis_points,
       (last(avg_close ORDER BY rate_date) - first(avg_close ORDER BY rate_date))
           / nullif(first(avg_close ORDER BY rate_date), 0) * 100 AS cycle_return
FROM islands
GROUP BY symbol, direction, island
