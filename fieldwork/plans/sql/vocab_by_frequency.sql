-- 20,000-slot bag vocabulary of labelled training text: [UNK] at 0, then tokens by count desc, token desc.
WITH docs AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), toks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM docs
), counts AS (
  SELECT token, count(*) AS term_count FROM toks GROUP BY token
), ranked AS (
  SELECT token, term_count, row_number() OVER (ORDER BY term_count DESC, token DESC) AS r FROM counts
)
SELECT '[UNK]' AS token, CAST(0 AS INTEGER) AS token_id, CAST(NULL AS BIGINT) AS term_count
UNION ALL
SELECT token, CAST(r AS INTEGER), term_count FROM ranked WHERE r <= 19999
