-- uses: import_rate_files
SELECT *, 'kept' AS origin FROM policy_rates ANTI JOIN import_rate_files USING (market, rate_date)
UNION ALL
SELECT rate_id, market, rate_date, f.policy_rate, f.rate_change, f.change_type, f.basis_points,
       if(rate_id IS NULL, 'inserted', 'updated')
FROM import_rate_files f LEFT JOIN policy_rates USING (market, rate_date)
