WITH n AS (SELECT count(*) AS rows FROM churn_records),
a AS (SELECT 'all_columns' AS subset, (SELECT count(*) FROM churn_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_records)) AS surplus),
b AS (SELECT 'customerID' AS subset, sum(c - 1) AS surplus FROM (SELECT customerID, count(*) AS c FROM churn_records GROUP BY customerID))
SELECT subset, CAST(surplus AS BIGINT) AS surplus, 100.0 * surplus / rows AS percent FROM (SELECT * FROM a UNION ALL SELECT * FROM b), n
