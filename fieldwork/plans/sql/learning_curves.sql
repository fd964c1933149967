-- Counted metric values per (run, epoch, metric) with the value at the run's last counted epoch.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss ASC NULLS LAST) AS k FROM training_history) WHERE k = 1),
l AS (
  SELECT run_id, epoch, 'train_loss' AS metric, train_loss AS value FROM h
  UNION ALL SELECT run_id, epoch, 'val_loss', val_loss FROM h
  UNION ALL SELECT run_id, epoch, 'train_accuracy', train_accuracy FROM h
  UNION ALL SELECT run_id, epoch, 'val_accuracy', val_accuracy FROM h
),
c AS (SELECT * FROM l WHERE value IS NOT NULL AND NOT isnan(value))
SELECT run_id, epoch, metric, value, arg_max(value, epoch) OVER (PARTITION BY run_id, metric) AS final_value FROM c
