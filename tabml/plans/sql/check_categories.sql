SELECT column_name, value, count(*) AS count FROM (
  SELECT 'gender' AS column_name, gender AS value FROM churn_records WHERE gender NOT IN ('Male', 'Female', 'Other')
  UNION ALL SELECT 'Churn', Churn FROM churn_records WHERE Churn NOT IN ('Yes', 'No')
  UNION ALL SELECT 'Contract', Contract FROM churn_records WHERE Contract NOT IN ('Month-to-month', 'One year', 'Two year'))
GROUP BY ALL
