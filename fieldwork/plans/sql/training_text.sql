-- Text of distinct labelled training reviews.
SELECT DISTINCT review_id, text FROM reviews
WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
