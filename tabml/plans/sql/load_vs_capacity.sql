WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), k AS (SELECT endpoint, count(DISTINCT instance_id) AS k FROM req GROUP BY endpoint),
c AS (SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, count(*) AS calls FROM req GROUP BY ALL)
SELECT endpoint, window_start, calls, CAST(least(greatest(ceil(calls / 70.0), 1), 4) AS INTEGER) AS needed, calls / k AS load,
  CASE WHEN calls / k <= 100 THEN 0 WHEN calls / k <= 150 THEN 1 ELSE 2 END AS step FROM c JOIN k USING (endpoint)
