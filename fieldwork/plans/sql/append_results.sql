-- Text and signal result rows as stored, matched by column name.
SELECT run_id, hidden_dim, dropout, max_epochs, test_accuracy, model_name, CAST(NULL AS VARCHAR) AS optimizer FROM sweep_runs WHERE family = 'text'
UNION ALL
SELECT run_id, NULL, NULL, NULL, test_accuracy, NULL, optimizer FROM sweep_runs WHERE family = 'signals'
