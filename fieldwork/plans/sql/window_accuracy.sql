-- Share of labelled windows predicted right, per model.
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1)
SELECT model_tag, count(*) AS n, avg(CASE WHEN list_position(probs, list_max(probs)) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p JOIN lab USING (sample_id) GROUP BY model_tag
