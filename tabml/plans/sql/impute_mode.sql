WITH m AS (
  SELECT k, v FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY n DESC, v) AS rn FROM (
    SELECT k, v, count(*) AS n FROM (
      SELECT 'gender' AS k, gender AS v FROM churn_records UNION ALL
      SELECT 'TechSupport', TechSupport FROM churn_records UNION ALL
      SELECT 'Churn', Churn FROM churn_records) WHERE v IS NOT NULL GROUP BY k, v)) WHERE rn = 1)
SELECT customerID, extracted_at, coalesce(gender, (SELECT v FROM m WHERE k = 'gender')) AS gender,
  coalesce(TechSupport, (SELECT v FROM m WHERE k = 'TechSupport')) AS TechSupport,
  coalesce(Churn, (SELECT v FROM m WHERE k = 'Churn')) AS Churn FROM churn_records
