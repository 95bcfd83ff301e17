SELECT model_family, CAST(rank AS INTEGER) AS rank, run_id, run_name, created_ts FROM (SELECT *, row_number() OVER (PARTITION BY model_family
  ORDER BY created_ts DESC, run_id DESC) AS rank FROM training_runs WHERE status = 'Completed') WHERE rank <= 5
