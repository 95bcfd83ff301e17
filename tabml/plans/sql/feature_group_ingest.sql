SELECT CAST(row_number() OVER (ORDER BY block_id) - 1 AS VARCHAR) AS record_id, '2026-03-02T00:00:00Z' AS event_time, * FROM housing_blocks
