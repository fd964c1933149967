-- Per (split, class): stored rows, distinct reviews, null and blank texts, text lengths in code points.
WITH stored AS (SELECT split, class_name, count(*) AS n_rows FROM reviews GROUP BY ALL),
d AS (SELECT DISTINCT * FROM reviews)
SELECT s.split, s.class_name, s.n_rows, count(*) AS n_reviews,
  count(*) FILTER (WHERE d.text IS NULL) AS n_null_text,
  count(*) FILTER (WHERE regexp_matches(d.text, '^[[:space:]]*$')) AS n_blank_text,
  CAST(min(length(d.text)) AS INTEGER) AS min_chars, CAST(max(length(d.text)) AS INTEGER) AS max_chars
FROM stored s JOIN d USING (split, class_name) GROUP BY s.split, s.class_name, s.n_rows
