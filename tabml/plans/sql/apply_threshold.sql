WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), s AS (SELECT request_id, CAST(trim(response) AS DOUBLE) AS score FROM req WHERE endpoint = 'churn-rt-prod'
  AND status_code = 200 AND response IS NOT NULL AND strpos(response, chr(10)) = 0 AND regexp_matches(trim(response), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
SELECT request_id, score, CASE WHEN score >= 0.5 THEN 'Yes' ELSE 'No' END AS inclusive, CASE WHEN score > 0.5 THEN 'Yes' ELSE 'No' END AS strict FROM s
