-- Tokens back from encoded ids: every token outside the integer vocabulary becomes [UNK].
WITH train AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), ttoks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM train
), ranked AS (
  SELECT token, row_number() OVER (ORDER BY count(*) DESC, token DESC) + 1 AS token_id FROM ttoks GROUP BY token
), vocab AS (
  SELECT token FROM ranked WHERE token_id <= 19999
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id, regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+') AS t
  FROM docs
), flat AS (
  SELECT review_id, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM toks
), words AS (
  SELECT f.review_id, f.pos, CASE WHEN v.token IS NULL THEN '[UNK]' ELSE f.token END AS word
  FROM flat f LEFT JOIN vocab v ON f.token = v.token
)
SELECT d.review_id,
       coalesce((SELECT string_agg(word, ' ' ORDER BY pos) FROM words w WHERE w.review_id = d.review_id), '') AS decoded
FROM docs d
