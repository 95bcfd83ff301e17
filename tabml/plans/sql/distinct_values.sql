SELECT DISTINCT column_name, value FROM (SELECT 'gender' AS column_name, gender AS value FROM churn_records UNION ALL SELECT 'Partner' AS column_name, Partner AS value FROM churn_records UNION ALL SELECT 'Dependents' AS column_name, Dependents AS value FROM churn_records UNION ALL SELECT 'PhoneService' AS column_name, PhoneService AS value FROM churn_records UNION ALL SELECT 'MultipleLines' AS column_name, MultipleLines AS value FROM churn_records UNION ALL SELECT 'InternetService' AS column_name, InternetService AS value FROM churn_records UNION ALL SELECT 'OnlineSecurity' AS column_name, OnlineSecurity AS value FROM churn_records UNION ALL SELECT 'TechSupport' AS column_name, TechSupport AS value FROM churn_records UNION ALL SELECT 'Contract' AS column_name, Contract AS value FROM churn_records UNION ALL SELECT 'PaperlessBilling' AS column_name, PaperlessBilling AS value FROM churn_records UNION ALL SELECT 'PaymentMethod' AS column_name, PaymentMethod AS value FROM churn_records UNION ALL SELECT 'Churn' AS column_name, Churn AS value FROM churn_records) WHERE value IS NOT NULL
