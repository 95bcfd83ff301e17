WITH r AS (SELECT * FROM training_runs WHERE tuning_job IS NOT NULL AND status = 'Completed' AND objective_value IS NOT NULL AND NOT isnan(objective_value))
SELECT tuning_job, run_id, objective_value, trials FROM (SELECT *, count(*) OVER (PARTITION BY tuning_job) AS trials,
  row_number() OVER (PARTITION BY tuning_job ORDER BY CASE WHEN objective_metric = 'validation:rmse' THEN objective_value ELSE -objective_value END, run_id) AS rn FROM r) WHERE rn = 1
