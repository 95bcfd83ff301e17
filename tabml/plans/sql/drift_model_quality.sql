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
f AS (SELECT CAST(to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, score,
  CASE WHEN (score >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END AS ok, ts < TIMESTAMPTZ '2026-03-09 00:00:00+00' AS base FROM scored)
SELECT day, count(*) AS n, avg(score) AS mean_score, avg(ok) AS accuracy, 1 - avg(ok) AS error_rate,
  avg(ok) - (SELECT avg(ok) FROM f WHERE base) AS delta_accuracy FROM f GROUP BY day
