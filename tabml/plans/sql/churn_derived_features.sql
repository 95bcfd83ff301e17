WITH cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1) SELECT customerID, CASE WHEN tenure > 0 AND tenure <= 12 THEN '0-12m'
  WHEN tenure > 12 AND tenure <= 24 THEN '13-24m' WHEN tenure > 24 AND tenure <= 48 THEN '25-48m'
  WHEN tenure > 48 AND tenure <= 72 THEN '49-72m' WHEN tenure > 72 THEN '72m+' END AS tenure_band,
  coalesce((CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) / nullif(CAST(tenure AS DOUBLE), 0), 0.0) AS charges_per_month,
  CASE WHEN coalesce((CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END), 0.0) > -1 THEN ln(1 + coalesce((CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END), 0.0)) END AS log_total_charges,
  CASE WHEN tenure <= 6 THEN 1 ELSE 0 END AS is_new_customer FROM cust
