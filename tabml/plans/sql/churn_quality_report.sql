WITH e(column_name, expected_type) AS (VALUES ('customerID', 'string'), ('gender', 'string'), ('tenure', 'int'),
  ('MonthlyCharges', 'double'), ('TotalCharges', 'double'), ('Churn', 'string')),
a AS (SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
  WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS actual_type FROM (DESCRIBE churn_records)),
sch AS (SELECT (SELECT count(*) FROM e WHERE column_name NOT IN (SELECT column_name FROM a)) > 0 AS any_missing,
  (SELECT count(*) FROM e JOIN a USING (column_name) WHERE expected_type <> actual_type) AS mismatches),
n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE customerID IS NULL) AS c1, count(*) FILTER (WHERE gender IS NULL) AS c2,
  count(*) FILTER (WHERE tenure IS NULL) AS c3, count(*) FILTER (WHERE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) IS NULL) AS c4,
  count(*) FILTER (WHERE (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) IS NULL) AS c5, count(*) FILTER (WHERE Churn IS NULL) AS c6,
  count(*) FILTER (WHERE tenure < 0 OR tenure > 120) AS r1, count(*) FILTER (WHERE (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) < 0 OR (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) > 1000) AS r2,
  count(*) FILTER (WHERE (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) < 0 OR (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) > 100000) AS r3,
  count(*) FILTER (WHERE gender NOT IN ('Male', 'Female', 'Other')) AS k1, count(*) FILTER (WHERE Churn NOT IN ('Yes', 'No')) AS k2
  FROM churn_records),
l AS (SELECT 'tenure' AS col, CAST(tenure AS DOUBLE) AS v FROM churn_records UNION ALL SELECT 'MonthlyCharges', (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) FROM churn_records
  UNION ALL SELECT 'TotalCharges', (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) FROM churn_records),
f AS (SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY col),
o AS (SELECT count(DISTINCT col) AS k FROM l JOIN f USING (col) WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)),
d AS (SELECT (SELECT count(*) FROM churn_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_records)) AS dup),
s AS (SELECT CAST((CASE WHEN any_missing THEN 1 ELSE 0 END) + mismatches AS INTEGER) AS schema_issues,
  CAST((CASE WHEN 100.0 * c1 / rows > 20 THEN 1 ELSE 0 END) + (CASE WHEN 100.0 * c2 / rows > 20 THEN 1 ELSE 0 END)
     + (CASE WHEN 100.0 * c3 / rows > 20 THEN 1 ELSE 0 END) + (CASE WHEN 100.0 * c4 / rows > 20 THEN 1 ELSE 0 END)
     + (CASE WHEN 100.0 * c5 / rows > 20 THEN 1 ELSE 0 END) + (CASE WHEN 100.0 * c6 / rows > 20 THEN 1 ELSE 0 END) AS INTEGER) AS null_issues,
  CAST((r1 > 0)::INT + (r2 > 0)::INT + (r3 > 0)::INT AS INTEGER) AS range_issues,
  CAST((k1 > 0)::INT + (k2 > 0)::INT AS INTEGER) AS category_issues,
  CAST(o.k AS INTEGER) AS outlier_issues, CAST(d.dup AS BIGINT) AS duplicate_rows FROM sch, n, o, d)
SELECT schema_issues, null_issues, range_issues, category_issues, outlier_issues,
  schema_issues + null_issues + range_issues + category_issues + outlier_issues AS issues, duplicate_rows,
  greatest(0, 100 - 10 * (schema_issues + null_issues + range_issues + category_issues + outlier_issues)) AS score,
  CASE WHEN greatest(0, 100 - 10 * (schema_issues + null_issues + range_issues + category_issues + outlier_issues)) >= 90 THEN 'excellent'
       WHEN greatest(0, 100 - 10 * (schema_issues + null_issues + range_issues + category_issues + outlier_issues)) >= 70 THEN 'acceptable'
       ELSE 'poor' END AS grade FROM s
