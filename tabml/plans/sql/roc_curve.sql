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
           WHERE s.score IS NOT NULL AND l.actual IN (0, 1)), t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM scored),
d AS (SELECT DISTINCT score FROM scored)
SELECT NULL::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT d.score, CAST((SELECT count(*) FROM scored s WHERE s.y = 0 AND s.score >= d.score) AS DOUBLE) / nullif(N, 0),
  CAST((SELECT count(*) FROM scored s WHERE s.y = 1 AND s.score >= d.score) AS DOUBLE) / nullif(P, 0) FROM d, t
