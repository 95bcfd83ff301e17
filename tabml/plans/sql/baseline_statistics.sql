WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), r AS (SELECT ts, string_split(payload, ',') AS p FROM req WHERE endpoint = 'churn-rt-prod' AND status_code = 200
  AND strpos(payload, chr(10)) = 0 AND len(string_split(payload, ',')) = 5
  AND list_bool_and(list_transform(string_split(payload, ','), lambda x: regexp_matches(trim(x), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')))),
l AS (SELECT ts < TIMESTAMPTZ '2026-03-09 00:00:00+00' AS b, f.feature, CAST(trim(p[f.i]) AS DOUBLE) AS value FROM r,
  (VALUES (1, 'tenure'), (2, 'monthly_charges'), (3, 'total_charges'), (4, 'num_services'), (5, 'contract_code')) f(i, feature)), bl AS (SELECT feature, value FROM l WHERE b),
s AS (SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max FROM bl GROUP BY feature),
h AS (SELECT feature, CASE WHEN max = min THEN 1 ELSE least(CAST(floor((value - min) / ((max - min) / 10)) AS INTEGER) + 1, 10) END AS bucket,
  count(*) AS n FROM bl JOIN s USING (feature) GROUP BY ALL)
SELECT s.feature, count, mean, std, min, p25, p50, p75, max, CAST(g.bucket AS INTEGER) AS bucket, CAST(coalesce(h.n, 0) AS BIGINT) AS bucket_count
FROM s CROSS JOIN range(1, 11) g(bucket) LEFT JOIN h ON h.feature = s.feature AND h.bucket = g.bucket
