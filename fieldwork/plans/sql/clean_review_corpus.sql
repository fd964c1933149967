-- Labelled reviews by their wording: lower-case A-Z, no ASCII punctuation, split at ASCII white space.
WITH labelled AS (
    SELECT DISTINCT review_id, split, class_name, text FROM reviews WHERE class_name IN ('neg', 'pos')
),
worded AS (
    SELECT review_id, split, class_name, regexp_extract_all(
        regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
        '[^ \t\n\x0b\f\r]+'
    ) AS tokens
    FROM labelled
),
kept AS (
    SELECT *, first_value(review_id) OVER (PARTITION BY tokens ORDER BY split <> 'test', review_id) AS first_id FROM worded
)
SELECT review_id, split, class_name,
    CASE WHEN tokens IS NULL OR len(tokens) = 0 THEN 'empty' WHEN first_id = review_id THEN 'keep' ELSE 'repeat' END AS status,
    CASE WHEN len(tokens) > 0 AND first_id <> review_id THEN first_id END AS same_as
FROM kept
