WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests),
s AS (
  SELECT request_id, endpoint, variant, ts, customer_id,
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
f AS (SELECT s.endpoint, s.variant, s.y, s.score >= 0.5 AS pos, coalesce(lower(trim(c.gender)) = 'female', false) AS d
  FROM scored s LEFT JOIN cust c ON c.customerID = s.customer_id WHERE s.ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
m AS (SELECT endpoint, variant, coalesce(2.0 * count(*) FILTER (WHERE pos AND y = 1) / nullif(count(*) FILTER (WHERE pos) + count(*) FILTER (WHERE y = 1), 0), 0) AS f1,
  abs(CAST(count(*) FILTER (WHERE NOT d AND pos) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT d), 0)
  - CAST(count(*) FILTER (WHERE d AND pos) AS DOUBLE) / nullif(count(*) FILTER (WHERE d), 0)) AS dpl FROM f GROUP BY ALL),
h AS (SELECT r.variant, r.ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AS now, pow(CAST(trim(r.response) AS DOUBLE) - l.actual, 2) AS e
  FROM req r JOIN lab l USING (request_id) WHERE endpoint = 'houseprice-rt-prod' AND status_code = 200
  AND regexp_matches(trim(response), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND strpos(response, chr(10)) = 0),
v AS (SELECT endpoint, variant, quantile_cont(model_latency_ms, 0.99) AS p99 FROM req WHERE ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY ALL),
c AS (SELECT endpoint, variant, 'p99_latency' AS criterion, p99 AS value, 100.0 AS limit_value, p99 < 100 AS ok FROM v
  UNION ALL SELECT v.endpoint, v.variant, 'f1', f1, 0.85, f1 > 0.85 FROM v LEFT JOIN m USING (endpoint, variant) WHERE v.endpoint LIKE 'churn-%'
  UNION ALL SELECT v.endpoint, v.variant, 'dpl', dpl, 0.1, dpl < 0.1 FROM v LEFT JOIN m USING (endpoint, variant) WHERE v.endpoint LIKE 'churn-%'
  UNION ALL SELECT v.endpoint, v.variant, 'rmse', a, b, a < b FROM v LEFT JOIN (SELECT variant, sqrt(avg(e) FILTER (WHERE now)) AS a,
    sqrt(avg(e) FILTER (WHERE NOT now)) AS b FROM h GROUP BY variant) USING (variant) WHERE v.endpoint = 'houseprice-rt-prod')
SELECT endpoint, variant, criterion, CAST(value AS DOUBLE) AS value, CAST(limit_value AS DOUBLE) AS limit_value, coalesce(ok, false) AS passed,
  bool_and(coalesce(ok, false)) OVER (PARTITION BY endpoint, variant) AS promote FROM c
