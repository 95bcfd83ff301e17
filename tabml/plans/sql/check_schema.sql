WITH e(column_name, expected_type) AS (VALUES ('customerID', 'string'), ('gender', 'string'), ('tenure', 'int'),
  ('MonthlyCharges', 'double'), ('TotalCharges', 'double'), ('Churn', 'string'), ('Age', 'double')),
a AS (SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS actual_type FROM (DESCRIBE churn_records)),
j AS (SELECT coalesce(e.column_name, a.column_name) AS column_name, expected_type, actual_type,
  CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra' WHEN expected_type <> actual_type THEN 'mismatch' ELSE 'ok' END AS status
  FROM e FULL JOIN a ON e.column_name = a.column_name)
SELECT column_name, expected_type, actual_type, status,
  status = 'mismatch' OR (status = 'missing' AND column_name = (SELECT min(column_name) FROM j WHERE status = 'missing')) AS issue FROM j
