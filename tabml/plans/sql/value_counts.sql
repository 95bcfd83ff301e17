SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM (SELECT column_name, value, count(*) AS count FROM (
  SELECT 'gender' AS column_name, gender AS value FROM churn_records UNION ALL SELECT 'Contract', Contract FROM churn_records
  UNION ALL SELECT 'InternetService', InternetService FROM churn_records UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM churn_records
  UNION ALL SELECT 'Churn', Churn FROM churn_records) WHERE value IS NOT NULL GROUP BY ALL)
