-- Recommender runs with a counted validation error strictly below 0.1.
WITH r AS (SELECT DISTINCT * FROM sweep_runs)
SELECT run_id, sweep_id, k, CASE lower(optimizer) WHEN 'sgd' THEN 'SGD' WHEN 'adam' THEN 'Adam' WHEN 'rmsprop' THEN 'RMSprop' WHEN 'adagrad' THEN 'Adagrad' WHEN 'adamw' THEN 'AdamW' WHEN 'lbfgs' THEN 'LBFGS' ELSE optimizer END AS optimizer, final_val_mse FROM r
WHERE family = 'recommender' AND final_val_mse IS NOT NULL AND NOT isnan(final_val_mse) AND final_val_mse < 0.1
