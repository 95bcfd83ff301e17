WITH o AS (SELECT CAST(count(customerID) AS DOUBLE) / count(*) AS c, CAST(count(DISTINCT customerID) AS DOUBLE) / nullif(count(customerID), 0) AS u,
  CAST(count(*) FILTER (WHERE length(customerID) = 10) AS DOUBLE) / nullif(count(customerID), 0) AS l,
  stddev_samp(CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS s FROM churn_records)
SELECT 'customerID_completeness' AS rule, c AS observed, coalesce(c >= 1.0, false) AS passed FROM o
UNION ALL SELECT 'customerID_uniqueness', u, coalesce(u = 1.0, false) FROM o
UNION ALL SELECT 'customerID_length_10', l, coalesce(l >= 1.0, false) FROM o
UNION ALL SELECT 'MonthlyCharges_std_max_100', s, coalesce(s <= 100, false) FROM o
