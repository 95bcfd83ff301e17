WITH cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1) SELECT customerID, tenure, CASE WHEN tenure > 0 AND tenure <= 12 THEN '0-12m'
  WHEN tenure > 12 AND tenure <= 24 THEN '13-24m' WHEN tenure > 24 AND tenure <= 48 THEN '25-48m'
  WHEN tenure > 48 AND tenure <= 72 THEN '49-72m' WHEN tenure > 72 THEN '72m+' END AS tenure_band FROM cust
