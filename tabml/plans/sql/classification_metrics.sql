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
           WHERE s.score IS NOT NULL AND l.actual IN (0, 1)), c AS (
SELECT endpoint, count(*) FILTER (WHERE y = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE y = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND score >= 0.5) AS tp FROM scored GROUP BY endpoint),
r AS (SELECT *, tn + fp + fn + tp AS n, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall FROM c)
SELECT endpoint, n, coalesce(CAST(tp + tn AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0) AS accuracy, precision, recall, coalesce(CAST(2 * precision * recall AS DOUBLE) / nullif(CAST(precision + recall AS DOUBLE), 0), 0.0) AS f1,
  coalesce(CAST(tn AS DOUBLE) / nullif(CAST(tn + fp AS DOUBLE), 0), 0.0) AS specificity, coalesce(CAST(tp + fn AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0) AS actual_rate, coalesce(CAST(tp + fp AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0.0) AS predicted_rate FROM r
