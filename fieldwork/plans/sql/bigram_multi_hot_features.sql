-- Distinct slots per review over a capped vocabulary of unigrams and bigrams, unknown = 0.
WITH train AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), ttoks AS (
  SELECT review_id, regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+') AS t
  FROM train
), tgrams AS (
  SELECT review_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS gram
  FROM ttoks
), ranked AS (
  SELECT gram, row_number() OVER (ORDER BY count(*) DESC, gram DESC) AS r FROM tgrams GROUP BY gram
), dtoks AS (
  SELECT review_id, regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+') AS t
  FROM docs
), dgrams AS (
  SELECT review_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS gram
  FROM dtoks
)
SELECT DISTINCT d.review_id, CAST(coalesce(k.r, 0) AS INTEGER) AS token_id, 1.0::DOUBLE AS value
FROM dgrams d LEFT JOIN (SELECT gram, r FROM ranked WHERE r <= 19999) k ON d.gram = k.gram
