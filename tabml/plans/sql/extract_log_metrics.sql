WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM training_log),
m AS (SELECT run_id, seq, metric, regexp_extract(line, pat, 1) AS raw FROM l, (VALUES ('train_loss', 'Train Loss: ([0-9.eE+-]+)'),
  ('val_loss', 'Val Loss: ([0-9.eE+-]+)'), ('val_accuracy', 'Val Acc: ([0-9.eE+-]+)'), ('train_rmse', 'train-rmse:([0-9.eE+-]+)'),
  ('validation_rmse', 'validation-rmse:([0-9.eE+-]+)')) p(metric, pat))
SELECT run_id, seq, metric, CAST(raw AS DOUBLE) AS value FROM m WHERE regexp_matches(raw, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
