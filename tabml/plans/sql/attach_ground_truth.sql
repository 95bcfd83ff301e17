WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), lab AS (SELECT request_id, arg_max(actual, label_ts) AS actual, max(label_ts) AS label_ts FROM ground_truth GROUP BY request_id)
SELECT request_id, endpoint, ts, response, actual, label_ts FROM req LEFT JOIN lab USING (request_id)
