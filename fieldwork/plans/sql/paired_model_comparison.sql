-- Reviews that one of two models gets right and the other wrong.
WITH latest AS (
    SELECT review_id, model_tag, prob_pos FROM review_scores
    WHERE prob_pos IS NOT NULL AND NOT isnan(prob_pos)
    QUALIFY row_number() OVER (PARTITION BY review_id, model_tag ORDER BY scored_at DESC, prob_pos DESC) = 1
),
judged AS (
    SELECT review_id, model_tag, (prob_pos > 0.5) = (class_name = 'pos') AS is_right
    FROM latest JOIN (SELECT DISTINCT review_id, class_name FROM reviews WHERE split = 'test' AND class_name IN ('neg', 'pos')) USING (review_id)
),
counts AS (
    SELECT a.model_tag AS model_a, b.model_tag AS model_b, count(*) AS n,
        count(*) FILTER (a.is_right AND b.is_right) AS both_right,
        count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
        count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b
    FROM judged a JOIN judged b ON a.review_id = b.review_id AND a.model_tag < b.model_tag
    GROUP BY ALL
),
tested AS (SELECT *, CASE WHEN only_a + only_b = 0 THEN 0 ELSE (only_a - only_b) / sqrt(only_a + only_b) END AS z FROM counts)
SELECT *, CASE WHEN z > 1.96 THEN model_a WHEN z < -1.96 THEN model_b END AS better FROM tested
