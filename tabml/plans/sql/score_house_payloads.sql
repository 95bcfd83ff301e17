WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), l AS (SELECT request_id, unnest(string_split(payload, chr(10))) AS line,
  unnest(range(1, len(string_split(payload, chr(10))) + 1)) AS line_no FROM req WHERE endpoint = 'houseprice-rt-prod'),
p AS (SELECT request_id, CAST(line_no AS INTEGER) AS line_no, string_split(line, ',') AS f,
  len(string_split(line, ',')) = 5 AND list_bool_and(list_transform(string_split(line, ','), lambda x: regexp_matches(trim(x), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AS ok FROM l)
SELECT request_id, line_no, CASE WHEN ok THEN 300000 + 50 * CAST(trim(f[1]) AS DOUBLE) + 25000 * CAST(trim(f[2]) AS DOUBLE) + 30000 * CAST(trim(f[3]) AS DOUBLE) END AS prediction,
  CASE WHEN ok THEN NULL ELSE 'parse' END AS error FROM p
