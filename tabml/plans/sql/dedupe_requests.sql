SELECT DISTINCT ON (request_id) * FROM endpoint_requests
