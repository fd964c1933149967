-- 9 x 9 confusion counts per model, zeros included.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1),
s AS (SELECT model_tag, label, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred_label FROM p JOIN lab USING (sample_id)),
grid AS (SELECT m.model_tag, CAST(a.i AS INTEGER) AS label, CAST(b.i AS INTEGER) AS pred_label
         FROM (SELECT DISTINCT model_tag FROM s) m, range(1, 10) a(i), range(1, 10) b(i))
SELECT g.model_tag, g.label, g.pred_label, count(s.model_tag) AS n
FROM grid g LEFT JOIN s USING (model_tag, label, pred_label) GROUP BY ALL
