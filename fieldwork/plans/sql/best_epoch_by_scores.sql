-- Accuracies over all reviews that a model scored in any epoch; the best epoch by the train split.
WITH latest AS (
    SELECT model_tag, epoch, review_id, prob_pos FROM review_epoch_scores
    WHERE prob_pos IS NOT NULL AND NOT isnan(prob_pos)
    QUALIFY row_number() OVER (PARTITION BY model_tag, epoch, review_id ORDER BY scored_at DESC, prob_pos DESC) = 1
),
truth AS (SELECT DISTINCT review_id, split, class_name FROM reviews WHERE class_name IN ('neg', 'pos')),
judged AS (
    SELECT model_tag, epoch, review_id, split = 'train' AS validates, (prob_pos > 0.5) = (class_name = 'pos') AS is_right
    FROM latest JOIN truth USING (review_id)
),
totals AS (
    SELECT model_tag, count(DISTINCT review_id) FILTER (validates) AS n_val, count(DISTINCT review_id) FILTER (NOT validates) AS n_test
    FROM judged GROUP BY model_tag
),
curves AS (
    SELECT model_tag, epoch, count(*) FILTER (is_right AND validates) AS v, count(*) FILTER (is_right AND NOT validates) AS t
    FROM judged GROUP BY model_tag, epoch
)
SELECT model_tag, epoch AS best_epoch, v / n_val AS val_accuracy, t / nullif(n_test, 0) AS test_accuracy, n_val, n_test
FROM curves JOIN totals USING (model_tag)
WHERE n_val > 0
QUALIFY row_number() OVER (PARTITION BY model_tag ORDER BY v DESC, epoch) = 1
