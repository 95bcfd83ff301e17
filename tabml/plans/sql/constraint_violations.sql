WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), b AS (SELECT * FROM req WHERE ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'), c AS (SELECT * FROM req WHERE ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
bl AS (SELECT ts, 'model_latency_ms' AS field, CAST(model_latency_ms AS DOUBLE) AS num, NULL::VARCHAR AS cat FROM b UNION ALL SELECT ts, 'overhead_latency_ms' AS field, CAST(overhead_latency_ms AS DOUBLE) AS num, NULL::VARCHAR AS cat FROM b UNION ALL SELECT ts, 'endpoint', NULL::DOUBLE, endpoint FROM b UNION ALL SELECT ts, 'variant', NULL::DOUBLE, variant FROM b UNION ALL SELECT ts, 'content_type', NULL::DOUBLE, content_type FROM b UNION ALL SELECT ts, 'instance_type', NULL::DOUBLE, instance_type FROM b), cl AS (SELECT ts, 'model_latency_ms' AS field, CAST(model_latency_ms AS DOUBLE) AS num, NULL::VARCHAR AS cat FROM c UNION ALL SELECT ts, 'overhead_latency_ms' AS field, CAST(overhead_latency_ms AS DOUBLE) AS num, NULL::VARCHAR AS cat FROM c UNION ALL SELECT ts, 'endpoint', NULL::DOUBLE, endpoint FROM c UNION ALL SELECT ts, 'variant', NULL::DOUBLE, variant FROM c UNION ALL SELECT ts, 'content_type', NULL::DOUBLE, content_type FROM c UNION ALL SELECT ts, 'instance_type', NULL::DOUBLE, instance_type FROM c),
cons AS (SELECT field, min(num) AS lo, max(num) AS hi, avg(CASE WHEN CASE WHEN field IN ('endpoint', 'variant', 'content_type', 'instance_type') THEN cat IS NULL ELSE num IS NULL END THEN 0.0 ELSE 1.0 END) AS compl FROM bl GROUP BY field),
known AS (SELECT DISTINCT field, cat FROM bl WHERE cat IS NOT NULL),
agg AS (SELECT field, count(*) FILTER (WHERE NOT (field IN ('endpoint', 'variant', 'content_type', 'instance_type')) AND num IS NOT NULL AND (num < lo OR num > hi)) AS range_n,
  count(*) FILTER (WHERE CASE WHEN field IN ('endpoint', 'variant', 'content_type', 'instance_type') THEN cat IS NULL ELSE num IS NULL END) AS nulls, avg(CASE WHEN CASE WHEN field IN ('endpoint', 'variant', 'content_type', 'instance_type') THEN cat IS NULL ELSE num IS NULL END THEN 0.0 ELSE 1.0 END) AS compl_cur, max(compl) AS compl_base,
  count(*) FILTER (WHERE field IN ('endpoint', 'variant', 'content_type', 'instance_type') AND cat IS NOT NULL AND k.cat IS NULL) AS unseen
  FROM cl JOIN cons USING (field) LEFT JOIN known k USING (field, cat) GROUP BY field)
SELECT field, 'range' AS kind, range_n AS count FROM agg WHERE range_n > 0
UNION ALL SELECT field, 'completeness', nulls FROM agg WHERE compl_cur < compl_base - 0.01
UNION ALL SELECT field, 'unseen_category', unseen FROM agg WHERE unseen > 0
