WITH c AS (SELECT package_group, package_id, min(struct_pack(t := event_ts, i := event_id)) AS first FROM model_package_events WHERE event_type = 'created' GROUP BY ALL),
v AS (SELECT package_group, package_id, CAST(row_number() OVER (PARTITION BY package_group ORDER BY first.t, first.i) AS INTEGER) AS version FROM c),
s AS (SELECT package_id, arg_max(approval_status, struct_pack(t := event_ts, i := event_id)) AS status FROM model_package_events GROUP BY package_id)
SELECT package_group, package_id, version, status, CAST(max(CASE WHEN status = 'Approved' THEN version END) OVER (PARTITION BY package_group) AS INTEGER) AS latest_approved
FROM v LEFT JOIN s USING (package_id)
