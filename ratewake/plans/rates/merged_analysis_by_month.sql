-- uses: merged_analysis, monthly_price_change
SELECT m.* REPLACE (change_pct AS monthly_change)
FROM merged_analysis m
LEFT JOIN monthly_price_change c ON c.symbol = m.symbol AND c.year_month = m.year_month
