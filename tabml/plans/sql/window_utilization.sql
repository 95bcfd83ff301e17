WITH m AS (SELECT DISTINCT ON (instance_id, ts) * FROM instance_metrics)
SELECT endpoint, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start, avg(cpu_util) AS cpu_mean, avg(mem_util) AS mem_mean,
  coalesce(avg(cpu_util) > 80, false) OR coalesce(avg(mem_util) > 80, false) AS upgrade,
  coalesce(avg(cpu_util) < 20, false) AND coalesce(avg(mem_util) < 20, false) AS downsize FROM m GROUP BY ALL
