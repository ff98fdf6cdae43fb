-- uses: merged_analysis
WITH centred AS (
    SELECT symbol, change_type, avg_daily_return AS y,
           avg(y) OVER (PARTITION BY symbol, change_type) AS group_mean,
           avg(y) OVER (PARTITION BY symbol) AS grand_mean
    FROM merged_analysis
    WHERE change_type IS NOT NULL AND avg_daily_return IS NOT NULL
), sums AS (
    SELECT symbol, count(*) AS n, count(DISTINCT change_type) AS group_count,
           sum(pow(group_mean - grand_mean, 2)) AS among, sum(pow(y - group_mean, 2)) AS inside
    FROM centred
    GROUP BY symbol
), tests AS (
    SELECT symbol, n, group_count, group_count - 1 AS df_between, n - group_count AS df_within,
           if(group_count = 1 OR among < 1e-18, 0, among) AS ss_between,
           if(inside < 1e-18, 0, inside) AS ss_within,
           ss_between / nullif(df_between, 0) AS ms_between,
           ss_within / nullif(df_within, 0) AS ms_within,
           ms_between / nullif(ms_within, 0) AS f_value,
           df_within / 2 AS a, df_between / 2 AS b, a / (a + b * f_value) AS x
    FROM sums
)
SELECT * EXCLUDE (x, a, b), ${incomplete_beta} AS p_value FROM tests
