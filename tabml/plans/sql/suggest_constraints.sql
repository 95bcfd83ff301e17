WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), b AS (SELECT * FROM req WHERE ts < TIMESTAMPTZ '2026-03-09 00:00:00+00')
SELECT 'model_latency_ms' AS field, min(model_latency_ms) AS min, max(model_latency_ms) AS max, count(model_latency_ms) / count(*) AS completeness, NULL::VARCHAR[] AS categories FROM b
UNION ALL SELECT 'overhead_latency_ms', min(overhead_latency_ms), max(overhead_latency_ms), count(overhead_latency_ms) / count(*), NULL FROM b
UNION ALL SELECT 'endpoint', NULL, NULL, count(endpoint) / count(*), list_sort(list_distinct(list(endpoint))) FROM b
UNION ALL SELECT 'variant', NULL, NULL, count(variant) / count(*), list_sort(list_distinct(list(variant))) FROM b
UNION ALL SELECT 'content_type', NULL, NULL, count(content_type) / count(*), list_sort(list_distinct(list(content_type))) FROM b
UNION ALL SELECT 'instance_type', NULL, NULL, count(instance_type) / count(*), list_sort(list_distinct(list(instance_type))) FROM b
