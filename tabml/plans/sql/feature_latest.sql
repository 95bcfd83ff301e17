SELECT record_id, event_time, write_time, tenure, monthly_charges, total_charges, contract, internet_service, num_services, support_tickets_30d
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY event_time DESC, write_time DESC) AS rn FROM feature_records) WHERE rn = 1 AND NOT is_deleted
