WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests) SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, count(*) AS invocations, count(*) / 60.0 AS rate_per_second FROM req GROUP BY ALL
