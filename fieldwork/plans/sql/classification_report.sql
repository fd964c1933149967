-- Per-class precision, recall, F1 and support, with accuracy, macro and weighted F1 per model.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1),
s AS (SELECT model_tag, label, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred_label FROM p JOIN lab USING (sample_id)),
classes AS (SELECT DISTINCT model_tag, label FROM s UNION SELECT DISTINCT model_tag, pred_label FROM s),
per AS (
  SELECT c.model_tag, c.label,
    (SELECT count(*) FROM s WHERE s.model_tag = c.model_tag AND s.label = c.label) AS support,
    (SELECT count(*) FROM s WHERE s.model_tag = c.model_tag AND s.pred_label = c.label) AS predicted,
    (SELECT count(*) FROM s WHERE s.model_tag = c.model_tag AND s.label = c.label AND s.pred_label = c.label) AS tp
  FROM classes c
), m AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
)
SELECT model_tag, CAST(label AS INTEGER) AS label, precision, recall, f1, support,
  sum(tp) OVER w / sum(support) OVER w AS accuracy, avg(f1) OVER w AS macro_f1, sum(f1 * support) OVER w / sum(support) OVER w AS weighted_f1
FROM f WINDOW w AS (PARTITION BY model_tag)
