WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests),
v AS (SELECT endpoint, variant, count(DISTINCT instance_id) AS k FROM req GROUP BY ALL),
p AS (SELECT endpoint, variant, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS period_start,
  quantile_cont(model_latency_ms, 0.99) AS value FROM req GROUP BY ALL),
c AS (SELECT endpoint, variant, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS period_start, count(*) AS calls FROM req GROUP BY ALL),
b AS (SELECT 'variant_latency' AS alarm, v.endpoint, v.variant, g.t AS period_start, p.value, coalesce(p.value > 500, false) AS breach
  FROM v, generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:55:00+00', INTERVAL 5 MINUTE) g(t)
  LEFT JOIN p ON p.endpoint = v.endpoint AND p.variant = v.variant AND p.period_start = g.t
  UNION ALL SELECT 'high_load', v.endpoint, v.variant, g.t, coalesce(calls / k, 0), coalesce(calls / k > 100, false)
  FROM v, generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-15 23:59:00+00', INTERVAL 1 MINUTE) g(t)
  LEFT JOIN c ON c.endpoint = v.endpoint AND c.variant = v.variant AND c.period_start = g.t)
SELECT alarm, endpoint, variant, period_start, value, CASE WHEN breach AND coalesce(lag(breach) OVER w, false) THEN 'ALARM' ELSE 'OK' END AS state
FROM b WINDOW w AS (PARTITION BY alarm, endpoint, variant ORDER BY period_start)
