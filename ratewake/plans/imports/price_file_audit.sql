-- uses: price_lines
SELECT symbol, file_name,
       count(*) AS line_count,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       (min(fields[1]) FILTER (verdict = 'accepted'))::DATE AS first_date,
       (max(fields[1]) FILTER (verdict = 'accepted'))::DATE AS last_date
FROM price_lines
GROUP BY symbol, file_name
