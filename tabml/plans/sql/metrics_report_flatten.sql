SELECT run_id, name, value FROM (
  SELECT run_id, 'hyperparameters.max_depth' AS name, CAST(hyperparameters.max_depth AS DOUBLE) AS value FROM training_runs
  UNION ALL SELECT run_id, 'hyperparameters.eta', hyperparameters.eta FROM training_runs
  UNION ALL SELECT run_id, 'hyperparameters.num_round', CAST(hyperparameters.num_round AS DOUBLE) FROM training_runs
  UNION ALL SELECT run_id, 'hyperparameters.subsample', hyperparameters.subsample FROM training_runs
  UNION ALL SELECT run_id, 'hyperparameters.colsample_bytree', hyperparameters.colsample_bytree FROM training_runs
  UNION ALL SELECT run_id, 'hyperparameters.min_child_weight', hyperparameters.min_child_weight FROM training_runs
  UNION ALL SELECT run_id, 'objective', objective_value FROM training_runs)
