-- Text runs with the model name defaulting to TF-IDF.
WITH r AS (SELECT DISTINCT * FROM sweep_runs)
SELECT run_id, hidden_dim, dropout, max_epochs, test_accuracy, coalesce(model_name, 'TF-IDF') AS model_name FROM r WHERE family = 'text'
