WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests) SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS bin_start, count(*) AS count, avg(model_latency_ms) AS mean_latency FROM req
WHERE model_latency_ms IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
