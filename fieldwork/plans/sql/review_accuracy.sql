-- Share of labelled reviews classified right per model (positive when p > 0.5).
WITH s AS (SELECT review_id, model_tag, prob_pos FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model_tag ORDER BY scored_at DESC, prob_pos DESC) AS k FROM review_scores WHERE prob_pos IS NOT NULL) WHERE k = 1), l AS (SELECT DISTINCT review_id, CASE class_name WHEN 'neg' THEN 0 ELSE 1 END AS label FROM reviews WHERE class_name IN ('neg', 'pos'))
SELECT model_tag, count(*) AS n, avg(CASE WHEN (prob_pos > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s JOIN l USING (review_id) GROUP BY model_tag
