WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests),
s AS (
  SELECT request_id, endpoint, ts, customer_id,
    CASE WHEN starts_with(trim(response), '{') THEN
      (CASE WHEN json_valid(response) AND regexp_matches(trim(json_extract_string(response, '$.churn_probability')), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(json_extract_string(response, '$.churn_probability')) AS DOUBLE) END)
    ELSE (CASE WHEN regexp_matches(trim(response), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(response) AS DOUBLE) END) END AS score
  FROM req
  WHERE endpoint IN ('churn-rt-prod', 'churn-srv-json') AND status_code = 200 AND response IS NOT NULL
    AND strpos(response, chr(10)) = 0),
lab AS (SELECT request_id, arg_max(actual, label_ts) AS actual, max(label_ts) AS label_ts FROM ground_truth GROUP BY request_id),
scored AS (SELECT s.*, CAST(l.actual AS INTEGER) AS y FROM s JOIN lab l USING (request_id)
           WHERE s.score IS NOT NULL AND l.actual IN (0, 1)),
cust AS (SELECT * FROM churn_records QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC) = 1),
f AS (SELECT c.Contract AS subgroup, s.score >= 0.5 AS pos, coalesce(lower(trim(c.gender)) = 'female', false) AS d
  FROM scored s LEFT JOIN cust c ON c.customerID = s.customer_id),
g AS (SELECT subgroup, count(*) AS rows,
  coalesce(CAST(count(*) FILTER (WHERE NOT pos AND d) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT pos), 0), 0)
  - coalesce(CAST(count(*) FILTER (WHERE pos AND d) AS DOUBLE) / nullif(count(*) FILTER (WHERE pos), 0), 0) AS dd FROM f GROUP BY subgroup)
SELECT false AS is_total, subgroup, rows, dd FROM g UNION ALL SELECT true, NULL, sum(rows), sum(rows * dd) / sum(rows) FROM g
