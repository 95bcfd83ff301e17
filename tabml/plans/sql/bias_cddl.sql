WITH r AS (SELECT *, lower(trim(Churn)) = 'yes' AS pos, coalesce(lower(trim(gender)) = 'female', false) AS d FROM churn_records
  WHERE lower(trim(Churn)) IN ('yes', 'no')),
g AS (SELECT Contract AS subgroup, count(*) AS rows,
  coalesce(CAST(count(*) FILTER (WHERE NOT pos AND d) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT pos), 0), 0)
  - coalesce(CAST(count(*) FILTER (WHERE pos AND d) AS DOUBLE) / nullif(count(*) FILTER (WHERE pos), 0), 0) AS dd FROM r GROUP BY Contract)
SELECT subgroup, rows, dd FROM g UNION ALL SELECT NULL, sum(rows), sum(rows * dd) / sum(rows) FROM g
