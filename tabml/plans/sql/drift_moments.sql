WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), r AS (SELECT ts, string_split(payload, ',') AS p FROM req WHERE endpoint = 'churn-rt-prod' AND status_code = 200
  AND strpos(payload, chr(10)) = 0 AND len(string_split(payload, ',')) = 5
  AND list_bool_and(list_transform(string_split(payload, ','), lambda x: regexp_matches(trim(x), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')))),
l AS (SELECT ts < TIMESTAMPTZ '2026-03-09 00:00:00+00' AS b, f.feature, CAST(trim(p[f.i]) AS DOUBLE) AS v FROM r,
  (VALUES (1, 'tenure'), (2, 'monthly_charges'), (3, 'total_charges'), (4, 'num_services'), (5, 'contract_code')) f(i, feature)),
g AS (SELECT feature, avg(v) FILTER (WHERE b) AS mean_base, avg(v) FILTER (WHERE NOT b) AS mean_cur, var_samp(v) FILTER (WHERE b) AS vb,
  var_samp(v) FILTER (WHERE NOT b) AS vc, count(*) FILTER (WHERE b) AS nb, count(*) FILTER (WHERE NOT b) AS nc FROM l GROUP BY feature)
SELECT feature, mean_base, mean_cur, CASE WHEN sqrt(vb / nb + vc / nc) <> 0 THEN (mean_cur - mean_base) / sqrt(vb / nb + vc / nc) END AS z,
  CASE WHEN sqrt(vb) <> 0 THEN sqrt(vc) / sqrt(vb) END AS std_ratio FROM g
