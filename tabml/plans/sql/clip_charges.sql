SELECT customerID, extracted_at, CASE WHEN (CASE WHEN isnan(CAST(tenure AS DOUBLE)) THEN NULL ELSE CAST(tenure AS DOUBLE) END) < 0 THEN 0.0 WHEN (CASE WHEN isnan(CAST(tenure AS DOUBLE)) THEN NULL ELSE CAST(tenure AS DOUBLE) END) > 120 THEN 120.0 ELSE (CASE WHEN isnan(CAST(tenure AS DOUBLE)) THEN NULL ELSE CAST(tenure AS DOUBLE) END) END AS tenure, CASE WHEN (CASE WHEN isnan(CAST(MonthlyCharges AS DOUBLE)) THEN NULL ELSE CAST(MonthlyCharges AS DOUBLE) END) < 0 THEN 0.0 WHEN (CASE WHEN isnan(CAST(MonthlyCharges AS DOUBLE)) THEN NULL ELSE CAST(MonthlyCharges AS DOUBLE) END) > 1000 THEN 1000.0 ELSE (CASE WHEN isnan(CAST(MonthlyCharges AS DOUBLE)) THEN NULL ELSE CAST(MonthlyCharges AS DOUBLE) END) END AS MonthlyCharges,
  CASE WHEN (CASE WHEN isnan(CAST(TotalCharges AS DOUBLE)) THEN NULL ELSE CAST(TotalCharges AS DOUBLE) END) < 0 THEN 0.0 WHEN (CASE WHEN isnan(CAST(TotalCharges AS DOUBLE)) THEN NULL ELSE CAST(TotalCharges AS DOUBLE) END) > 100000 THEN 100000.0 ELSE (CASE WHEN isnan(CAST(TotalCharges AS DOUBLE)) THEN NULL ELSE CAST(TotalCharges AS DOUBLE) END) END AS TotalCharges FROM churn_records
