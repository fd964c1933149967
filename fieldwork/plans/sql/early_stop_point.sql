-- First epoch where the best is under target (recommender: 0.1) or patience (100, else 20) runs out, else the last.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss ASC NULLS LAST) AS k FROM training_history) WHERE k = 1),
kept AS (SELECT run_id, epoch, val_loss FROM h WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)),
b AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_val FROM kept),
be AS (SELECT *, (SELECT min(k2.epoch) FROM kept k2 WHERE k2.run_id = b.run_id AND k2.epoch <= b.epoch AND k2.val_loss = b.best_val) AS best_epoch FROM b),
fam AS (SELECT DISTINCT run_id, family FROM sweep_runs),
s AS (
  SELECT be.*, CASE WHEN f.family = 'recommender' THEN 100 ELSE 20 END AS patience,
         CASE WHEN f.family = 'recommender' THEN 0.1 END AS target
  FROM be LEFT JOIN fam f USING (run_id)
),
r AS (
  SELECT *, CASE WHEN target IS NOT NULL AND best_val < target THEN 'target' WHEN epoch - best_epoch >= patience THEN 'patience' END AS reason FROM s
),
first_stop AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS q FROM r WHERE reason IS NOT NULL) WHERE q = 1),
last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS q FROM r) WHERE q = 1)
SELECT l.run_id, CAST(coalesce(f.epoch, l.epoch) AS INTEGER) AS stop_epoch, CAST(coalesce(f.best_epoch, l.best_epoch) AS INTEGER) AS best_epoch,
       coalesce(f.best_val, l.best_val) AS best_val, coalesce(f.reason, 'end') AS reason
FROM last_row l LEFT JOIN first_stop f USING (run_id)
