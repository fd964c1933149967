-- Distinct recommender runs with the stored optimizer name.
SELECT DISTINCT run_id, sweep_id, k, optimizer, final_val_mse, train_time_s FROM sweep_runs WHERE family = 'recommender'
