WITH r AS (SELECT lower(trim(Churn)) = 'yes' AS pos, coalesce(lower(trim(gender)) = 'female', false) AS d FROM churn_records
  WHERE lower(trim(Churn)) IN ('yes', 'no')),
c AS (SELECT count(*) FILTER (WHERE NOT d) AS n_a, count(*) FILTER (WHERE d) AS n_d, count(*) FILTER (WHERE NOT d AND pos) AS pos_a,
  count(*) FILTER (WHERE d AND pos) AS pos_d FROM r),
p AS (SELECT *, CAST(pos_a AS DOUBLE) / nullif(n_a, 0) AS qa, CAST(pos_d AS DOUBLE) / nullif(n_d, 0) AS qd FROM c),
m AS (SELECT 'CI' AS metric, CAST(CAST(n_a - n_d AS DOUBLE) / nullif(n_a + n_d, 0) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'CI_glossary' AS metric, CAST(CAST(pos_d AS DOUBLE) / nullif(pos_a, 0) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'DPL' AS metric, CAST(qa - qd AS DOUBLE) AS value FROM p
UNION ALL SELECT 'DPL_glossary' AS metric, CAST(qd - qa AS DOUBLE) AS value FROM p
UNION ALL SELECT 'KL' AS metric, CAST(((CASE WHEN qa = 0 THEN 0.0 WHEN qd = 0 THEN NULL ELSE qa * ln(qa / qd) END) + (CASE WHEN (1 - qa) = 0 THEN 0.0 WHEN (1 - qd) = 0 THEN NULL ELSE (1 - qa) * ln((1 - qa) / (1 - qd)) END)) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'JS' AS metric, CAST(0.5 * ((CASE WHEN qa = 0 THEN 0.0 WHEN ((qa + qd) / 2) = 0 THEN NULL ELSE qa * ln(qa / ((qa + qd) / 2)) END) + (CASE WHEN (1 - qa) = 0 THEN 0.0 WHEN (((1 - qa) + (1 - qd)) / 2) = 0 THEN NULL ELSE (1 - qa) * ln((1 - qa) / (((1 - qa) + (1 - qd)) / 2)) END)) + 0.5 * ((CASE WHEN qd = 0 THEN 0.0 WHEN ((qa + qd) / 2) = 0 THEN NULL ELSE qd * ln(qd / ((qa + qd) / 2)) END) + (CASE WHEN (1 - qd) = 0 THEN 0.0 WHEN (((1 - qa) + (1 - qd)) / 2) = 0 THEN NULL ELSE (1 - qd) * ln((1 - qd) / (((1 - qa) + (1 - qd)) / 2)) END)) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'JS_glossary' AS metric, CAST((((CASE WHEN qa = 0 THEN 0.0 WHEN qd = 0 THEN NULL ELSE qa * ln(qa / qd) END) + (CASE WHEN (1 - qa) = 0 THEN 0.0 WHEN (1 - qd) = 0 THEN NULL ELSE (1 - qa) * ln((1 - qa) / (1 - qd)) END)) + ((CASE WHEN qd = 0 THEN 0.0 WHEN qa = 0 THEN NULL ELSE qd * ln(qd / qa) END) + (CASE WHEN (1 - qd) = 0 THEN 0.0 WHEN (1 - qa) = 0 THEN NULL ELSE (1 - qd) * ln((1 - qd) / (1 - qa)) END))) / 2 AS DOUBLE) AS value FROM p
UNION ALL SELECT 'LP' AS metric, CAST(sqrt((qa - qd) ^ 2 + ((1 - qa) - (1 - qd)) ^ 2) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'TVD' AS metric, CAST(0.5 * (abs(qa - qd) + abs((1 - qa) - (1 - qd))) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'KS' AS metric, CAST(greatest(abs(qa - qd), abs((1 - qa) - (1 - qd))) AS DOUBLE) AS value FROM p)
SELECT metric, value, coalesce(metric IN ('DPL', 'KL', 'JS', 'KS') AND abs(value) > 0.1, false) AS flagged FROM m
