WITH file_lines AS (SELECT *, symbol AS owner FROM price_file_lines), split AS (
${split_lines})
SELECT *,
       CASE WHEN first_line != 'Date,Open,High,Low,Close,Volume' THEN 'bad_header'
            WHEN line IN ('', first_line) THEN 'skipped'
            WHEN len(fields) != 6 THEN 'bad_field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR fields[1] < '0001' OR TRY_CAST(fields[1] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(array_to_string(fields[2:6], ';'),
                                       '((-?[0-9]+(\.[0-9]+)?)?;){4}(-?[0-9]{1,18})?')
                 THEN 'bad_number'
            ELSE 'accepted' END AS verdict
FROM split
