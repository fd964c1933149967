-- ln(1 + N / (1 + df)) per kept token of the training vocabulary; [UNK] gets the mean.
WITH docs AS (
  SELECT DISTINCT review_id, text FROM reviews
  WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
), toks AS (
  SELECT review_id, unnest(regexp_extract_all(
    regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
    '[^ \t\n\v\f\r]+')) AS token
  FROM docs
), counts AS (
  SELECT token, count(*) AS term_count, count(DISTINCT review_id) AS doc_count FROM toks GROUP BY token
), ranked AS (
  SELECT token, doc_count, row_number() OVER (ORDER BY term_count DESC, token DESC) AS r FROM counts
), kept AS (
  SELECT token, CAST(r AS INTEGER) AS token_id, doc_count,
         ln(1 + (SELECT count(*) FROM docs) / (1 + doc_count)) AS idf
  FROM ranked WHERE r <= 19999
)
SELECT '[UNK]' AS token, CAST(0 AS INTEGER) AS token_id, CAST(NULL AS BIGINT) AS doc_count,
       (SELECT avg(idf) FROM kept) AS idf
UNION ALL
SELECT token, token_id, doc_count, idf FROM kept
