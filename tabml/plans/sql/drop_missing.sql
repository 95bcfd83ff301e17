SELECT customerID, extracted_at, gender, tenure, MonthlyCharges, TotalCharges, Churn FROM churn_records
WHERE gender IS NOT NULL AND tenure IS NOT NULL AND (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) IS NOT NULL AND (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) IS NOT NULL AND Churn IS NOT NULL
