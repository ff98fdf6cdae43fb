-- uses: merged_analysis
SELECT sector, change_type,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER () * 100 AS percent_of_total,
       count(*) / sum(count(*)) OVER (PARTITION BY sector) * 100 AS percent_of_sector
FROM merged_analysis JOIN instruments USING (symbol)
WHERE avg_close IS NOT NULL
GROUP BY sector, change_type
