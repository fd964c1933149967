-- floor(0.2 * n_c) reviews of each class to validation, ranked by md5('1337:<review_id>').
WITH train AS (
  SELECT DISTINCT review_id, class_name FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos')
), ranked AS (
  SELECT review_id, class_name,
         row_number() OVER (PARTITION BY class_name ORDER BY md5('1337:' || CAST(review_id AS VARCHAR)), review_id) - 1 AS r,
         count(*) OVER (PARTITION BY class_name) AS n
  FROM train
)
SELECT review_id, class_name, CASE WHEN r < floor(n * 2 / 10) THEN 'val' ELSE 'train' END AS part FROM ranked
