-- Review and window accuracies rounded to 3 decimals and as percentage text.
WITH s AS (SELECT review_id, model_tag, prob_pos FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model_tag ORDER BY scored_at DESC, prob_pos DESC) AS k FROM review_scores WHERE prob_pos IS NOT NULL) WHERE k = 1), l AS (SELECT DISTINCT review_id, CASE class_name WHEN 'neg' THEN 0 ELSE 1 END AS label FROM reviews WHERE class_name IN ('neg', 'pos')), lab AS (SELECT sample_id, min(label) AS label FROM accel_labels WHERE label IS NOT NULL GROUP BY sample_id HAVING min(label) = max(label) AND min(label) BETWEEN 1 AND 9), p AS (SELECT sample_id, model_tag, probs FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, model_tag ORDER BY scored_at DESC, probs DESC) AS k FROM window_scores WHERE probs IS NOT NULL) WHERE k = 1),
acc AS (
  SELECT model_tag, avg(CASE WHEN (prob_pos > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM s JOIN l USING (review_id) GROUP BY model_tag
  UNION ALL
  SELECT model_tag, avg(CASE WHEN list_position(probs, list_max(probs)) = label THEN 1.0 ELSE 0.0 END) FROM p JOIN lab USING (sample_id) GROUP BY model_tag
)
SELECT model_tag, round(accuracy, 3) AS accuracy_3, CASE WHEN accuracy IS NULL THEN 'N/A' ELSE printf('%.2f', round(accuracy * 100, 2)) || '%' END AS accuracy_pct FROM acc
