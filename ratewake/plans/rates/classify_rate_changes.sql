-- uses: merged_analysis
SELECT symbol,
       CASE WHEN coalesce(rate_change, 0) = 0 THEN 'Hold'
            ELSE if(abs(rate_change) > 0.25, 'Significant ', 'Minor ')
                 || if(rate_change < 0, 'Cut', 'Hike') END AS change_category,
       count(*) AS row_count,
       count(monthly_change) AS n,
       avg(monthly_change) AS mean_monthly_change
FROM merged_analysis
GROUP BY ALL
