-- Distinct vocabulary slots per review (unigram bag vocabulary, unknown = 0), value 1.0.
WITH train AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), ttoks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM train
), ranked AS (
  SELECT token, row_number() OVER (ORDER BY count(*) DESC, token DESC) AS r FROM ttoks GROUP BY token
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM docs
)
SELECT DISTINCT t.review_id, CAST(coalesce(k.r, 0) AS INTEGER) AS token_id, 1.0::DOUBLE AS value
FROM toks t LEFT JOIN (SELECT token, r FROM ranked WHERE r <= 19999) k ON t.token = k.token
