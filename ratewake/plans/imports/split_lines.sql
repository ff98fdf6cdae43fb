-- The table file_lines with each line cleaned and split, and with its file's first line.
SELECT *,
       first_value(line) OVER (PARTITION BY owner, file_name ORDER BY line_no) AS first_line,
       [regexp_replace(field, '(?s)^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line FROM file_lines)
