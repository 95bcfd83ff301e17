WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), r AS (SELECT * FROM req WHERE endpoint = 'churn-rt-prod'),
v AS (SELECT variant, quantile_cont(model_latency_ms, 0.99) AS p99, count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS rate_5xx,
  count(*) / CASE variant WHEN 'blue' THEN 0.9 WHEN 'green' THEN 0.1 END AS throughput FROM r GROUP BY variant),
m AS (SELECT variant, avg(cpu_util) AS cpu_mean, avg(mem_util) AS mem_mean FROM (SELECT DISTINCT ON (instance_id, ts) * FROM instance_metrics)
  WHERE endpoint = 'churn-rt-prod' GROUP BY variant),
g AS (SELECT * FROM v LEFT JOIN m USING (variant) WHERE variant = 'green'),
b AS (SELECT p99 AS blue_p99, throughput AS blue_throughput FROM v WHERE variant = 'blue')
SELECT p99, blue_p99, rate_5xx, cpu_mean, mem_mean, throughput, blue_throughput,
  coalesce(p99 < 150 AND p99 < 1.5 * blue_p99 AND rate_5xx < 0.01 AND cpu_mean < 80 AND mem_mean < 85 AND throughput > 0.9 * blue_throughput, false) AS passed
FROM g LEFT JOIN b ON true
