-- Recommender runs by latent size and optimizer, with the sweeps each optimizer wins.
WITH runs AS (
    SELECT DISTINCT run_id, sweep_id, k, final_val_mse, train_time_s, finished_at,
        CASE lower(optimizer)
            WHEN 'sgd' THEN 'SGD' WHEN 'adam' THEN 'Adam' WHEN 'rmsprop' THEN 'RMSprop'
            WHEN 'adagrad' THEN 'Adagrad' WHEN 'adamw' THEN 'AdamW' WHEN 'lbfgs' THEN 'LBFGS' ELSE optimizer
        END AS optimizer
    FROM sweep_runs
    WHERE family = 'recommender' AND k IS NOT NULL AND final_val_mse IS NOT NULL AND NOT isnan(final_val_mse)
),
history AS (
    SELECT run_id, epoch, val_loss FROM training_history
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss NULLS LAST) = 1
),
reached AS (SELECT run_id, min(epoch) AS reached_at FROM history WHERE val_loss < 0.1 GROUP BY run_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sweep_id, k ORDER BY final_val_mse, finished_at, run_id) AS place FROM runs)
SELECT k, optimizer, count(*) AS n_runs, avg(final_val_mse) AS mean_val_mse, avg(train_time_s) AS mean_time_s,
    count(*) FILTER (place = 1) AS n_best, count(reached_at) AS n_reached, avg(reached_at) AS mean_epochs
FROM ranked LEFT JOIN reached USING (run_id)
GROUP BY k, optimizer
