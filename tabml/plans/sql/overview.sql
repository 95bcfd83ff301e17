WITH d AS (SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE churn_records))
SELECT CAST(position AS INTEGER) AS position, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS data_type,
  (SELECT count(*) FROM churn_records) AS table_rows, CAST((SELECT count(*) FROM d) AS INTEGER) AS table_columns FROM d
