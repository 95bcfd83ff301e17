WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests) SELECT error_type, count(*) AS count FROM (SELECT CASE WHEN status_code BETWEEN 400 AND 499 THEN '4XX'
  WHEN status_code BETWEEN 500 AND 599 THEN '5XX' END AS error_type FROM req) WHERE error_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
