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
           WHERE s.score IS NOT NULL AND l.actual IN (0, 1)), p AS (SELECT a.endpoint, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
  FROM scored a JOIN scored b ON a.endpoint = b.endpoint AND a.y = 1 AND b.y = 0 GROUP BY a.endpoint),
n AS (SELECT endpoint, count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM scored GROUP BY endpoint)
SELECT n.endpoint, CASE WHEN P > 0 AND N > 0 THEN coalesce(w, 0) / (P * N) END AS auc FROM n LEFT JOIN p USING (endpoint)
