WITH m AS (SELECT DISTINCT ON (instance_id, ts) instance_id, ts, cpu_util, disk_util FROM instance_metrics)
SELECT instance_id, ts,
  coalesce(last_value(cpu_util IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(cpu_util IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS cpu_util,
  coalesce(last_value(disk_util IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(disk_util IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS disk_util
FROM m
