-- First position of the largest probability of each latest score vector.
WITH p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1)
SELECT sample_id, model_tag, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred_label, list_max(probs) AS max_prob FROM p
