WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), r AS (SELECT ts, string_split(payload, ',') AS p FROM req WHERE endpoint = 'churn-rt-prod' AND status_code = 200
  AND strpos(payload, chr(10)) = 0 AND len(string_split(payload, ',')) = 5
  AND list_bool_and(list_transform(string_split(payload, ','), lambda x: regexp_matches(trim(x), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')))),
l AS (SELECT ts < TIMESTAMPTZ '2026-03-09 00:00:00+00' AS b, f.feature, CAST(trim(p[f.i]) AS DOUBLE) AS value FROM r,
  (VALUES (1, 'tenure'), (2, 'monthly_charges'), (3, 'total_charges'), (4, 'num_services'), (5, 'contract_code')) f(i, feature)),
cc AS (SELECT CAST(value AS VARCHAR) AS category, count(*) FILTER (WHERE b) AS base, count(*) FILTER (WHERE NOT b) AS cur FROM l WHERE feature = 'contract_code' GROUP BY 1),
ct AS (SELECT content_type AS category, count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-03-09 00:00:00+00') AS base,
  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00') AS cur FROM req GROUP BY 1),
u AS (SELECT 'contract_code' AS field, * FROM cc UNION ALL SELECT 'content_type', * FROM ct),
t AS (SELECT field, sum(base) AS tb, sum(cur) AS tc FROM u GROUP BY field)
SELECT field, sum(CASE WHEN base > 0 THEN (cur - tc * base / tb) ^ 2 / (tc * base / tb) END) AS chi2,
  CAST(count(*) FILTER (WHERE base > 0) - 1 AS INTEGER) AS dof, CAST(coalesce(sum(cur) FILTER (WHERE base = 0), 0) AS BIGINT) AS unseen
FROM u JOIN t USING (field) GROUP BY field
