WITH p AS (SELECT 'customerID' AS column_name, count(*) FILTER (WHERE customerID IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'SeniorCitizen' AS column_name, count(*) FILTER (WHERE SeniorCitizen IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'Partner' AS column_name, count(*) FILTER (WHERE Partner IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'Dependents' AS column_name, count(*) FILTER (WHERE Dependents IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'tenure' AS column_name, count(*) FILTER (WHERE tenure IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'PhoneService' AS column_name, count(*) FILTER (WHERE PhoneService IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'MultipleLines' AS column_name, count(*) FILTER (WHERE MultipleLines IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'InternetService' AS column_name, count(*) FILTER (WHERE InternetService IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'OnlineSecurity' AS column_name, count(*) FILTER (WHERE OnlineSecurity IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'TechSupport' AS column_name, count(*) FILTER (WHERE TechSupport IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'Contract' AS column_name, count(*) FILTER (WHERE Contract IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'PaperlessBilling' AS column_name, count(*) FILTER (WHERE PaperlessBilling IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'PaymentMethod' AS column_name, count(*) FILTER (WHERE PaymentMethod IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'MonthlyCharges' AS column_name, count(*) FILTER (WHERE (MonthlyCharges IS NULL OR isnan(MonthlyCharges))) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'TotalCharges' AS column_name, count(*) FILTER (WHERE (TotalCharges IS NULL OR isnan(TotalCharges))) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'Churn' AS column_name, count(*) FILTER (WHERE Churn IS NULL) AS nulls, count(*) AS rows FROM churn_records UNION ALL SELECT 'extracted_at' AS column_name, count(*) FILTER (WHERE extracted_at IS NULL) AS nulls, count(*) AS rows FROM churn_records)
SELECT column_name, nulls, 100.0 * nulls / rows AS percent, rows - nulls AS valid, 100.0 * nulls / rows > 20 AS issue FROM p
UNION ALL SELECT '*', sum(nulls), 100.0 * sum(nulls) / (max(rows) * 18), max(rows) * 18 - sum(nulls), false FROM p
