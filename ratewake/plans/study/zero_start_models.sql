-- uses: merged_analysis_zero_start
WITH merged_analysis AS (SELECT * FROM merged_analysis_zero_start), regression_rows AS (
${regression_rows})
SELECT * FROM (
${rate_models})
