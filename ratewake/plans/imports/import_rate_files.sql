WITH file_lines AS (SELECT *, market AS owner FROM rate_file_lines), split AS (
${split_lines})
SELECT market,
       TRY_CAST(fields[1] AS DATE) AS rate_date,
       strftime(rate_date, '%Y%m') AS year_month,
       TRY_CAST(fields[2] AS DOUBLE) AS policy_rate,
       TRY_CAST(fields[3] AS DOUBLE) AS rate_change,
       nullif(fields[4], '') AS change_type,
       TRY_CAST(fields[5] AS INT) AS basis_points,
       file_name
FROM split
WHERE first_line = 'Date,Policy_Rate,Rate_Change,Change_Type,Basis_Points'
  AND len(fields) = 5
  AND regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND fields[1] >= '0001' AND rate_date IS NOT NULL
  AND regexp_full_match(fields[2], '(-?[0-9]+(\.[0-9]+)?)?')
  AND regexp_full_match(fields[3], '(-?[0-9]+(\.[0-9]+)?)?')
  AND regexp_full_match(fields[5], '(-?[0-9]{1,9})?')
QUALIFY row_number() OVER (PARTITION BY market, fields[1] ORDER BY file_name DESC, line_no DESC) = 1
