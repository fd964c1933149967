-- Validation error per (sweep, k) and optimizer, null for missing, uncounted or shared cells.
WITH r AS (SELECT DISTINCT * FROM sweep_runs),
c AS (
  SELECT sweep_id, k, CASE lower(optimizer) WHEN 'sgd' THEN 'SGD' WHEN 'adam' THEN 'Adam' WHEN 'rmsprop' THEN 'RMSprop' WHEN 'adagrad' THEN 'Adagrad' WHEN 'adamw' THEN 'AdamW' WHEN 'lbfgs' THEN 'LBFGS' ELSE optimizer END AS opt, count(*) AS n, any_value(final_val_mse) AS m
  FROM r WHERE family = 'recommender' AND k IS NOT NULL GROUP BY ALL
),
v AS (SELECT sweep_id, k, opt, CASE WHEN n = 1 AND m IS NOT NULL AND NOT isnan(m) THEN round(m, 4) END AS val FROM c)
SELECT sweep_id, k,
  max(val) FILTER (WHERE opt = 'SGD') AS sgd, max(val) FILTER (WHERE opt = 'Adam') AS adam,
  max(val) FILTER (WHERE opt = 'RMSprop') AS rmsprop, max(val) FILTER (WHERE opt = 'Adagrad') AS adagrad,
  max(val) FILTER (WHERE opt = 'AdamW') AS adamw, max(val) FILTER (WHERE opt = 'LBFGS') AS lbfgs
FROM v GROUP BY sweep_id, k
