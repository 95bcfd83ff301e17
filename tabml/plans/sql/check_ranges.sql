SELECT column_name, value, count(*) AS count FROM (
  SELECT 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS value FROM churn_records WHERE tenure < 0 OR tenure > 120
  UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM churn_records WHERE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) < 0 OR (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) > 1000
  UNION ALL SELECT 'TotalCharges', TotalCharges FROM churn_records WHERE (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) < 0 OR (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) > 100000)
GROUP BY ALL
