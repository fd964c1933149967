-- Mean binary cross-entropy per model with clipped probabilities.
WITH s AS (SELECT review_id, model_tag, prob_pos FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model_tag ORDER BY scored_at DESC, prob_pos DESC) AS k FROM review_scores WHERE prob_pos IS NOT NULL) WHERE k = 1), l AS (SELECT DISTINCT review_id, CASE class_name WHEN 'neg' THEN 0 ELSE 1 END AS label FROM reviews WHERE class_name IN ('neg', 'pos')),
c AS (SELECT model_tag, label, least(greatest(prob_pos, 1e-7), 1 - 1e-7) AS p FROM s JOIN l USING (review_id))
SELECT model_tag, count(*) AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM c GROUP BY model_tag
