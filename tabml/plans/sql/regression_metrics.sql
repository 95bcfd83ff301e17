WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), lab AS (SELECT request_id, arg_max(actual, label_ts) AS actual FROM ground_truth GROUP BY request_id),
p AS (SELECT request_id, CAST(trim(response) AS DOUBLE) AS prediction FROM req WHERE endpoint = 'houseprice-rt-prod' AND status_code = 200
  AND response IS NOT NULL AND strpos(response, chr(10)) = 0 AND regexp_matches(trim(response), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')),
j AS (SELECT prediction, actual, prediction - actual AS e FROM p JOIN lab USING (request_id))
SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN var_pop(actual) <> 0 THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
  100.0 * avg(CASE WHEN actual <> 0 THEN abs(e) / abs(actual) END) AS mape, count(*) FILTER (WHERE actual = 0) AS zero_actuals FROM j
