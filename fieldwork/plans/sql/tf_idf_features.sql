-- Raw count times idf per review and vocabulary slot; unknown tokens pooled in slot 0.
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
  SELECT token, CAST(r AS INTEGER) AS token_id,
         ln(1 + (SELECT count(*) FROM train) / (1 + doc_count)) AS idf
  FROM ranked WHERE r <= 19999
), idf AS (
  SELECT token, token_id, idf FROM kept
  UNION ALL SELECT '[UNK]', 0, (SELECT avg(idf) FROM kept)
), docs AS (
  SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL
), toks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM docs
), slots AS (
  SELECT t.review_id, coalesce(k.token_id, 0) AS token_id
  FROM toks t LEFT JOIN kept k ON t.token = k.token
)
SELECT s.review_id, s.token_id, count(*) AS tf, count(*) * max(i.idf) AS weight
FROM slots s JOIN idf i ON s.token_id = i.token_id
GROUP BY s.review_id, s.token_id
