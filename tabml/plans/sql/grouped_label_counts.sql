SELECT gender, Churn, count(*) AS count FROM churn_records GROUP BY ALL
