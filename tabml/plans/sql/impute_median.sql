WITH r AS (SELECT customerID, extracted_at, CAST(tenure AS DOUBLE) AS tenure,
  (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS MonthlyCharges, (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) AS TotalCharges FROM churn_records)
SELECT customerID, extracted_at, coalesce(tenure, (SELECT median(tenure) FROM r)) AS tenure,
  coalesce(MonthlyCharges, (SELECT median(MonthlyCharges) FROM r)) AS MonthlyCharges,
  coalesce(TotalCharges, (SELECT median(TotalCharges) FROM r)) AS TotalCharges FROM r
