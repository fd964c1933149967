-- Lowest counted validation error per sweep; ties to earliest finish, then smallest run_id.
WITH r AS (SELECT DISTINCT * FROM sweep_runs)
SELECT sweep_id, run_id, k, optimizer, final_val_mse FROM (
  SELECT sweep_id, run_id, k, CASE lower(optimizer) WHEN 'sgd' THEN 'SGD' WHEN 'adam' THEN 'Adam' WHEN 'rmsprop' THEN 'RMSprop' WHEN 'adagrad' THEN 'Adagrad' WHEN 'adamw' THEN 'AdamW' WHEN 'lbfgs' THEN 'LBFGS' ELSE optimizer END AS optimizer, final_val_mse,
         row_number() OVER (PARTITION BY sweep_id ORDER BY final_val_mse, finished_at, run_id) AS w
  FROM r WHERE family = 'recommender' AND final_val_mse IS NOT NULL AND NOT isnan(final_val_mse)
) WHERE w = 1
