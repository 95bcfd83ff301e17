WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests),
p AS (SELECT *, lag(ts) OVER (PARTITION BY instance_id ORDER BY ts, request_id) AS prev FROM req),
c AS (SELECT *, prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 AS cold FROM p)
SELECT endpoint, count(*) FILTER (WHERE cold) AS cold_calls, count(*) FILTER (WHERE NOT cold) AS warm_calls,
  avg(model_latency_ms) FILTER (WHERE cold) AS cold_mean, avg(model_latency_ms) FILTER (WHERE NOT cold) AS warm_mean,
  coalesce(avg(model_latency_ms) FILTER (WHERE cold) / nullif(avg(model_latency_ms) FILTER (WHERE NOT cold), 0), 0.0) AS ratio
FROM c GROUP BY endpoint
