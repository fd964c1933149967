-- The five highest-weighted known terms per review, ties by token ascending.
WITH train AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), ttoks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM train
), counts AS (
  SELECT token, count(*) AS term_count, count(DISTINCT review_id) AS doc_count FROM ttoks GROUP BY token
), ranked AS (
  SELECT token, doc_count, row_number() OVER (ORDER BY term_count DESC, token DESC) AS r FROM counts
), kept AS (
  SELECT token, ln(1 + (SELECT count(*) FROM train) / (1 + doc_count)) AS idf
  FROM ranked WHERE r <= 19999
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM docs
), weights AS (
  SELECT t.review_id, t.token, count(*) * max(k.idf) AS weight
  FROM toks t JOIN kept k ON t.token = k.token
  GROUP BY t.review_id, t.token
)
SELECT review_id, CAST(rank AS INTEGER) AS rank, token, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY weight DESC, token ASC) AS rank FROM weights
) WHERE rank <= 5
