-- Integer ids of every token in order (0 padding, 1 unknown, then 19,998 tokens by count).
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
  SELECT token, token_id FROM ranked WHERE token_id <= 19999
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id, regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+') AS t
  FROM docs
), flat AS (
  SELECT review_id, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM toks
), ids AS (
  SELECT f.review_id, f.pos, CAST(coalesce(v.token_id, 1) AS INTEGER) AS token_id
  FROM flat f LEFT JOIN vocab v ON f.token = v.token
)
SELECT d.review_id,
       coalesce((SELECT list(token_id ORDER BY pos) FROM ids WHERE ids.review_id = d.review_id), []::INTEGER[]) AS token_ids
FROM docs d
