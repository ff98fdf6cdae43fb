-- uses: price_lines
WITH cells AS (
    SELECT symbol, file_name, line, first_line, len(fields) AS width,
           generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM price_lines
), headings AS (
    SELECT DISTINCT symbol, file_name, width, column_no, field AS column_name
    FROM cells WHERE line = first_line
), data AS (
    SELECT *, nullif(field, '') AS text FROM cells WHERE line NOT IN ('', first_line)
)
SELECT symbol, file_name, column_no::INT AS column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001')
                 AND count(TRY_CAST(text AS DATE)) = count(text) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count,
       count(*) FILTER (field = '') AS empty_count
FROM headings LEFT JOIN data USING (symbol, file_name, width, column_no)
GROUP BY symbol, file_name, column_no, column_name
