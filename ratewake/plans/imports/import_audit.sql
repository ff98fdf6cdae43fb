-- uses: price_lines, import_price_files, import_rate_files
WITH file_lines AS (SELECT *, market AS owner FROM rate_file_lines), split AS (
${split_lines}), verdicts AS (
    SELECT 'price' AS kind, owner, file_name, verdict FROM price_lines
    UNION ALL
    SELECT 'rate', owner, file_name,
           CASE WHEN first_line != 'Date,Policy_Rate,Rate_Change,Change_Type,Basis_Points'
                     THEN 'bad_header'
                WHEN line IN ('', first_line) THEN 'skipped'
                WHEN len(fields) != 5 THEN 'bad_field_count'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR fields[1] < '0001' OR TRY_CAST(fields[1] AS DATE) IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(concat_ws(';', fields[2], fields[3], fields[5]),
                                           '((-?[0-9]+(\.[0-9]+)?)?;){2}(-?[0-9]{1,9})?')
                     THEN 'bad_number'
                ELSE 'accepted' END
    FROM split
), stored AS (
    SELECT 'price' AS kind, symbol AS owner, file_name, count(*) AS n, avg(close_price) AS mean
    FROM import_price_files GROUP BY ALL
    UNION ALL
    SELECT 'rate', market, file_name, count(*), avg(policy_rate) FROM import_rate_files GROUP BY ALL
)
SELECT kind, owner, file_name,
       count(*) AS line_count,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       coalesce(max(n), 0) AS stored_rows,
       if(abs(max(mean)) < 1e-9, 0, max(mean)) AS stored_mean
FROM verdicts LEFT JOIN stored USING (kind, owner, file_name)
GROUP BY kind, owner, file_name
