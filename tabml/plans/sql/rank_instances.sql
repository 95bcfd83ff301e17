WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), per AS (SELECT instance_type, count(*) AS calls, quantile_cont(model_latency_ms, 0.99) / 1000 AS p99_seconds,
  count(DISTINCT instance_id) * 336 AS instance_hours FROM req GROUP BY instance_type),
r AS (SELECT instance_type, p99_seconds, calls / instance_hours AS throughput, price_per_hour * instance_hours / calls * 1000 AS cost_per_1000
  FROM per JOIN instance_prices USING (instance_type) WHERE p99_seconds <= 1)
SELECT CAST(row_number() OVER (ORDER BY cost_per_1000, instance_type) AS INTEGER) AS rank, instance_type, p99_seconds, throughput, cost_per_1000
FROM r ORDER BY cost_per_1000, instance_type LIMIT 5
