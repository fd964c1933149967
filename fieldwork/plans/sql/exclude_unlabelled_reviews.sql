-- Distinct reviews outside the unlabelled class, neg = 0 and pos = 1.
SELECT DISTINCT review_id, split, class_name,
       CAST(CASE class_name WHEN 'neg' THEN 0 WHEN 'pos' THEN 1 END AS INTEGER) AS label, text
FROM reviews WHERE class_name <> 'unsup'
