WITH cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1),
l AS (SELECT customerID, 'gender' AS column_name, gender AS v FROM cust UNION ALL SELECT customerID, 'Partner' AS column_name, Partner AS v FROM cust UNION ALL SELECT customerID, 'Dependents' AS column_name, Dependents AS v FROM cust UNION ALL SELECT customerID, 'PhoneService' AS column_name, PhoneService AS v FROM cust UNION ALL SELECT customerID, 'MultipleLines' AS column_name, MultipleLines AS v FROM cust UNION ALL SELECT customerID, 'InternetService' AS column_name, InternetService AS v FROM cust UNION ALL SELECT customerID, 'OnlineSecurity' AS column_name, OnlineSecurity AS v FROM cust UNION ALL SELECT customerID, 'TechSupport' AS column_name, TechSupport AS v FROM cust UNION ALL SELECT customerID, 'Contract' AS column_name, Contract AS v FROM cust UNION ALL SELECT customerID, 'PaperlessBilling' AS column_name, PaperlessBilling AS v FROM cust UNION ALL SELECT customerID, 'PaymentMethod' AS column_name, PaymentMethod AS v FROM cust UNION ALL SELECT customerID, 'Churn' AS column_name, Churn AS v FROM cust),
b AS (SELECT column_name FROM l GROUP BY column_name HAVING count(v) > 0 AND bool_and(v IN ('Yes', 'No')) IS NOT FALSE AND count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN ('Yes', 'No')) = 0)
SELECT customerID, column_name, CASE v WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS value FROM l JOIN b USING (column_name)
