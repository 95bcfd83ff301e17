WITH l AS (
  SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS v FROM churn_records
  UNION ALL SELECT 'MonthlyCharges', (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) FROM churn_records
  UNION ALL SELECT 'TotalCharges', (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) FROM churn_records),
f AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n FROM l GROUP BY column_name)
SELECT f.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
  100.0 * count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / n AS percent,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) > 0 AS issue
FROM f JOIN l USING (column_name) WHERE v IS NOT NULL GROUP BY f.column_name, q1, q3, n
