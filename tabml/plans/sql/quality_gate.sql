SELECT run_id, objective_value, coalesce(NOT isnan(objective_value) AND objective_value < 50000, false) AS passed FROM training_runs
WHERE status = 'Completed' AND objective_metric = 'validation:rmse'
