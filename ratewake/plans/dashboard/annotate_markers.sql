-- uses: daily_bars
SELECT symbol, trade_date, close_price, marker_date, marker_name,
       (trade_date - marker_date)::INT AS days_since
FROM daily_bars
LEFT JOIN instruments i USING (symbol)
LEFT JOIN chart_markers m ON m.market = i.market AND marker_date <= trade_date
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY marker_date DESC, marker_id DESC) = 1
