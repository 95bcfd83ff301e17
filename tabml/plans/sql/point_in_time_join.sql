WITH req AS (SELECT DISTINCT ON (request_id) * FROM endpoint_requests), sp AS (SELECT request_id, customer_id, ts FROM req WHERE customer_id IS NOT NULL),
c AS (SELECT sp.request_id, f.*, row_number() OVER (PARTITION BY sp.request_id ORDER BY f.event_time DESC, f.write_time DESC) AS rn
  FROM sp JOIN feature_records f ON f.record_id = sp.customer_id AND f.event_time <= sp.ts AND f.write_time <= sp.ts)
SELECT sp.request_id, sp.customer_id, sp.ts, CASE WHEN NOT c.is_deleted THEN c.event_time END AS feature_time,
  CASE WHEN NOT c.is_deleted THEN c.tenure END AS tenure, CASE WHEN NOT c.is_deleted THEN c.monthly_charges END AS monthly_charges,
  CASE WHEN NOT c.is_deleted THEN c.total_charges END AS total_charges, CASE WHEN NOT c.is_deleted THEN c.contract END AS contract,
  CASE WHEN NOT c.is_deleted THEN c.internet_service END AS internet_service, CASE WHEN NOT c.is_deleted THEN c.num_services END AS num_services,
  CASE WHEN NOT c.is_deleted THEN c.support_tickets_30d END AS support_tickets_30d
FROM sp LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (request_id)
