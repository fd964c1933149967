-- Running best validation loss per run and the first epoch reaching it.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss ASC NULLS LAST) AS k FROM training_history) WHERE k = 1),
kept AS (SELECT run_id, epoch, val_loss FROM h WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)),
b AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_val FROM kept)
SELECT run_id, epoch, val_loss, best_val,
  CAST((SELECT min(k2.epoch) FROM kept k2 WHERE k2.run_id = b.run_id AND k2.epoch <= b.epoch AND k2.val_loss = b.best_val) AS INTEGER) AS best_epoch
FROM b
