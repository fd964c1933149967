-- Unigrams then bigrams of every review, ASCII dialect.
WITH docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id,
         regexp_extract_all(
           regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[!-/:-@\[-`{-~]', '', 'g'),
           '[^ \t\n\v\f\r]+') AS t
  FROM docs
), grams AS (
  SELECT review_id,
         list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS g
  FROM toks
)
SELECT review_id, CAST(generate_subscripts(g, 1) - 1 AS INTEGER) AS position, unnest(g) AS gram
FROM grams
