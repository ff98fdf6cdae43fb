-- uses: price_lines
SELECT symbol,
       TRY_CAST(fields[1] AS DATE) AS trade_date,
       TRY_CAST(fields[2] AS DOUBLE) AS open_price,
       TRY_CAST(fields[3] AS DOUBLE) AS high_price,
       TRY_CAST(fields[4] AS DOUBLE) AS low_price,
       TRY_CAST(fields[5] AS DOUBLE) AS close_price,
       TRY_CAST(fields[6] AS BIGINT) AS volume,
       file_name
FROM price_lines
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY symbol, fields[1] ORDER BY file_name DESC, line_no DESC) = 1
