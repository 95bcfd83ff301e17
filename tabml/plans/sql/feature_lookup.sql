WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), ids AS (SELECT DISTINCT customer_id FROM req WHERE customer_id IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC, write_time DESC) AS rn FROM feature_records)
  WHERE rn = 1 AND NOT is_deleted),
p AS (SELECT record_id, name AS feature, value FROM l UNPIVOT INCLUDE NULLS (value FOR name IN (
  CAST(tenure AS VARCHAR) AS tenure, CAST(monthly_charges AS VARCHAR) AS monthly_charges, CAST(total_charges AS VARCHAR) AS total_charges,
  contract AS contract, internet_service AS internet_service, CAST(num_services AS VARCHAR) AS num_services,
  CAST(support_tickets_30d AS VARCHAR) AS support_tickets_30d)))
SELECT ids.customer_id, p.feature, p.value FROM ids LEFT JOIN p ON p.record_id = ids.customer_id
