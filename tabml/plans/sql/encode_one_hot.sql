WITH cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1),
l AS (SELECT customerID, 'Contract' AS col, Contract AS v FROM cust UNION ALL SELECT customerID, 'InternetService' AS col, InternetService AS v FROM cust UNION ALL SELECT customerID, 'PaymentMethod' AS col, PaymentMethod AS v FROM cust UNION ALL SELECT customerID, 'MultipleLines' AS col, MultipleLines AS v FROM cust UNION ALL SELECT customerID, 'OnlineSecurity' AS col, OnlineSecurity AS v FROM cust UNION ALL SELECT customerID, 'TechSupport' AS col, TechSupport AS v FROM cust UNION ALL SELECT customerID, 'gender' AS col, gender AS v FROM cust),
lv AS (SELECT col, v AS level FROM (SELECT DISTINCT col, v FROM l WHERE v IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY col ORDER BY v COLLATE "binary") > 1)
SELECT l.customerID, lv.col || '_' || lv.level AS feature, CASE WHEN l.v = lv.level THEN 1 ELSE 0 END AS value
FROM l JOIN lv ON l.col = lv.col
