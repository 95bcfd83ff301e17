WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests) SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, count(*) AS invocations,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS errors_4xx, count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors_5xx,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) / count(*) AS error_rate_5xx FROM req GROUP BY ALL
