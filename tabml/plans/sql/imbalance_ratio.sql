WITH c AS (SELECT Churn, count(*) AS n FROM churn_records WHERE Churn IS NOT NULL GROUP BY Churn)
SELECT CAST(count(*) AS INTEGER) AS classes, min(n) AS smallest, max(n) AS largest, CAST(min(n) AS DOUBLE) / max(n) AS ratio FROM c
