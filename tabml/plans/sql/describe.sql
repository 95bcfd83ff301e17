WITH l AS (
  SELECT 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS DOUBLE) AS v FROM churn_records
  UNION ALL SELECT 'tenure', CAST(tenure AS DOUBLE) FROM churn_records
  UNION ALL SELECT 'MonthlyCharges', (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) FROM churn_records
  UNION ALL SELECT 'TotalCharges', (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) FROM churn_records)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name
