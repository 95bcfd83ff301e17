SELECT customerID, extracted_at, list_filter([
  CASE WHEN gender IS NULL THEN 'null_gender' END, CASE WHEN tenure IS NULL THEN 'null_tenure' END,
  CASE WHEN (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) IS NULL THEN 'null_MonthlyCharges' END, CASE WHEN (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) IS NULL THEN 'null_TotalCharges' END,
  CASE WHEN Churn IS NULL THEN 'null_Churn' END,
  CASE WHEN tenure < 0 OR tenure > 120 THEN 'range_tenure' END,
  CASE WHEN (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) < 0 OR (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) > 1000 THEN 'range_MonthlyCharges' END,
  CASE WHEN (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) < 0 OR (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) > 100000 THEN 'range_TotalCharges' END,
  CASE WHEN gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other') THEN 'category_gender' END,
  CASE WHEN Churn IS NOT NULL AND Churn NOT IN ('Yes', 'No') THEN 'category_Churn' END], lambda x: x IS NOT NULL) AS broken,
  len(broken) > 0 AS quarantined FROM churn_records
