WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests),
m AS (SELECT DISTINCT ON (instance_id, ts) * FROM instance_metrics),
eps AS (SELECT endpoint FROM req UNION SELECT endpoint FROM m),
grid AS (SELECT endpoint, g.p AS period_start FROM eps,
  generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:55:00+00', INTERVAL 5 MINUTE) g(p)),
r AS (SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS period_start, count(*) AS calls,
  quantile_cont(model_latency_ms, 0.99) AS p99, count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS e5 FROM req GROUP BY ALL),
u AS (SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS period_start, avg(cpu_util) AS cpu, avg(mem_util) AS mem
  FROM m GROUP BY ALL),
b AS (SELECT g.endpoint, g.period_start, p99, e5, cpu, mem, coalesce(calls, 0) AS calls, coalesce(p99 > 1000, false) AS hl, coalesce(e5 > 50, false) AS he,
  coalesce(cpu > 80, false) AS hc, coalesce(mem > 85, false) AS hm, coalesce(calls, 0) < 1 AS zt
  FROM grid g LEFT JOIN r USING (endpoint, period_start) LEFT JOIN u USING (endpoint, period_start)),
l AS (SELECT 'high_latency' AS alarm, 2 AS n, endpoint, period_start, CAST(p99 AS DOUBLE) AS value, hl AS breach FROM b
  UNION ALL SELECT 'high_errors', 1, endpoint, period_start, e5, he FROM b
  UNION ALL SELECT 'high_cpu', 2, endpoint, period_start, cpu, hc FROM b
  UNION ALL SELECT 'high_memory', 2, endpoint, period_start, mem, hm FROM b
  UNION ALL SELECT 'zero_traffic', 3, endpoint, period_start, calls, zt FROM b),
s AS (SELECT alarm, endpoint, period_start, value,
  CASE WHEN n = 1 THEN breach
       WHEN n = 2 THEN breach AND coalesce(lag(breach, 1) OVER w, false)
       ELSE breach AND coalesce(lag(breach, 1) OVER w, false) AND coalesce(lag(breach, 2) OVER w, false) END AS alarm_on
  FROM l WINDOW w AS (PARTITION BY alarm, endpoint ORDER BY period_start))
SELECT alarm, endpoint, period_start, value, CASE WHEN alarm_on THEN 'ALARM' ELSE 'OK' END AS state FROM s
