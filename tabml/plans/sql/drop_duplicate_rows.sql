SELECT DISTINCT * FROM churn_records
