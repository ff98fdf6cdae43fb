-- uses: finite_rates, annotate_markers, returns_by_event_date, merged_analysis, trend_lines
SELECT chart, subject, point_date, x, if(abs(y) < 1e-9, 0, y) AS y,
       if(abs(fitted) < 1e-9, 0, fitted) AS fitted, marker_name
FROM (
    SELECT chart, symbol AS subject, rate_date AS point_date, x, y, intercept + slope * x AS fitted
    FROM (SELECT 'change_scatter' AS chart, 'rate_change' AS x_name, symbol, rate_date,
                 rate_change AS x, monthly_change AS y FROM merged_analysis
          UNION ALL
          SELECT 'volatility_scatter', 'policy_rate', symbol, rate_date, policy_rate, volatility
          FROM merged_analysis)
    JOIN trend_lines USING (symbol, x_name)
    WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL BY NAME
    (SELECT 'rate' AS chart, r.market AS subject, rate_date AS point_date, policy_rate AS y,
            marker_name
     FROM finite_rates r
     LEFT JOIN chart_markers m ON m.market = r.market AND marker_date <= rate_date
     QUALIFY row_number() OVER (PARTITION BY rate_id ORDER BY marker_date DESC, marker_id DESC) = 1)
    UNION ALL BY NAME
    SELECT 'price' AS chart, symbol AS subject, trade_date AS point_date, close_price AS y,
           marker_name
    FROM annotate_markers
    UNION ALL BY NAME
    SELECT 'return_' || horizon || 'm' AS chart, market AS subject, cut_date AS point_date,
           sum_return AS y
    FROM returns_by_event_date
)
