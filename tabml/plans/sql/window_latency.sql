WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), l AS (SELECT * FROM req WHERE model_latency_ms IS NOT NULL)
SELECT endpoint, 60 AS period_s, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, quantile_cont(model_latency_ms, 0.5) AS p50, avg(model_latency_ms) AS mean,
  quantile_cont(model_latency_ms, 0.99) AS p99, max(model_latency_ms) AS max, quantile_cont(model_latency_ms, 0.99) / 1000 AS p99_seconds FROM l GROUP BY ALL
UNION ALL
SELECT endpoint, 300, to_timestamp(floor(epoch_us(ts) / 300000000) * 300), quantile_cont(model_latency_ms, 0.5), avg(model_latency_ms),
  quantile_cont(model_latency_ms, 0.99), max(model_latency_ms), quantile_cont(model_latency_ms, 0.99) / 1000 FROM l GROUP BY ALL
