SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") - 1 AS INTEGER) AS code FROM (
  SELECT DISTINCT column_name, level FROM (SELECT 'Contract' AS column_name, Contract AS level FROM churn_records
  UNION ALL SELECT 'InternetService', InternetService FROM churn_records UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM churn_records
  UNION ALL SELECT 'gender', gender FROM churn_records) WHERE level IS NOT NULL)
