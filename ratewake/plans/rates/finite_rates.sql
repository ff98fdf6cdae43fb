SELECT * REPLACE (CASE WHEN isfinite(policy_rate) THEN policy_rate END AS policy_rate,
                  CASE WHEN isfinite(rate_change) THEN rate_change END AS rate_change),
       strftime(rate_date, '%Y%m') AS year_month
FROM policy_rates
