-- uses: cut_forward_returns
WITH texts AS (
    SELECT *,
           [coalesce(if(r < 0, '', '+') || r::VARCHAR || '%', 'N/A')
            FOR r IN [round(x::DECIMAL(38, 8), 1) FOR x IN [return_1m, return_3m, return_6m]]] AS t
    FROM cut_forward_returns
)
SELECT symbol, cut_date, upper(strftime(cut_date, '%d%b%Y')) AS date_text, basis_points,
       coalesce(format('{:,}', round(level_at_cut::DECIMAL(38, 8))::BIGINT), 'N/A') AS level_text,
       t[1] AS text_1m, t[2] AS text_3m, t[3] AS text_6m,
       CASE t[1][1] WHEN '+' THEN 'positive' WHEN '-' THEN 'negative' END AS tone_1m,
       CASE t[2][1] WHEN '+' THEN 'positive' WHEN '-' THEN 'negative' END AS tone_3m,
       CASE t[3][1] WHEN '+' THEN 'positive' WHEN '-' THEN 'negative' END AS tone_6m
FROM texts
