WITH cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1), c AS (SELECT lower(trim(Churn)) AS churn_class, count(*) AS rows FROM cust
  WHERE lower(trim(Churn)) IN ('yes', 'no') GROUP BY 1)
SELECT churn_class, rows, CAST((SELECT sum(rows) FROM c) AS DOUBLE) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
