-- Mean -ln p[label] per model, plain and class-weighted, p clipped to [1e-7, 1 - 1e-7].
WITH lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), clean AS (SELECT DISTINCT sample_id, subject_id, channel_values FROM accel_windows WHERE channel_values IS NOT NULL AND len(channel_values) = 453 AND list_bool_and(list_transform(channel_values, lambda x: x IS NOT NULL AND isfinite(x)))), p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1),
c AS (SELECT label, count(*) AS n FROM clean JOIN lab USING (sample_id) GROUP BY label),
w AS (SELECT label, least(greatest((SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n), 0.5), 5.0) AS weight FROM c),
s AS (
  SELECT p.model_tag, -ln(least(greatest(p.probs[l.label], 1e-7), 1 - 1e-7)) AS nll, coalesce(w.weight, 1.0) AS weight
  FROM p JOIN lab l USING (sample_id) LEFT JOIN w ON w.label = l.label WHERE len(p.probs) = 9
)
SELECT model_tag, count(*) AS n, avg(nll) AS log_loss, sum(weight * nll) / count(*) AS weighted_log_loss FROM s GROUP BY model_tag
