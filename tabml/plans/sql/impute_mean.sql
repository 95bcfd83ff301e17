WITH r AS (SELECT customerID, extracted_at, CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
  CAST(tenure AS DOUBLE) AS tenure, (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS MonthlyCharges, (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) AS TotalCharges FROM churn_records)
SELECT customerID, extracted_at, coalesce(SeniorCitizen, (SELECT avg(SeniorCitizen) FROM r)) AS SeniorCitizen,
  coalesce(tenure, (SELECT avg(tenure) FROM r)) AS tenure,
  coalesce(MonthlyCharges, (SELECT avg(MonthlyCharges) FROM r)) AS MonthlyCharges,
  coalesce(TotalCharges, (SELECT avg(TotalCharges) FROM r)) AS TotalCharges FROM r
