-- uses: merged_analysis
SELECT symbol, lower(replace(change_type, 'Emergency ', '')) AS regime,
       count(*) AS row_count,
       count(monthly_change) AS n,
       avg(monthly_change) AS mean_monthly_change,
       avg(volatility) AS mean_volatility
FROM merged_analysis
WHERE change_type IN ('Cut', 'Emergency Cut', 'Hold', 'Hike')
GROUP BY ALL
