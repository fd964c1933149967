-- Chi-squared statistic of each word's presence against the class of labelled training reviews.
WITH train AS (
    SELECT DISTINCT review_id, class_name, text FROM reviews
    WHERE split = 'train' AND class_name IN ('neg', 'pos') AND text IS NOT NULL
),
size AS (SELECT CAST(count(*) FILTER (class_name = 'pos') AS DOUBLE) AS p, CAST(count(*) FILTER (class_name = 'neg') AS DOUBLE) AS n FROM train),
words AS (
    SELECT class_name, unnest(list_distinct(regexp_extract_all(
        regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[!-/:-@\[-`{-~]', '', 'g'),
        '[^ \t\n\x0b\f\r]+'
    ))) AS word
    FROM train
),
counts AS (SELECT word, count(*) FILTER (class_name = 'pos') AS n_pos, count(*) FILTER (class_name = 'neg') AS n_neg FROM words GROUP BY word),
scored AS (
    SELECT CASE WHEN n_pos * n > n_neg * p THEN 'pos' ELSE 'neg' END AS class_name, word, n_pos, n_neg,
        round((p + n) * pow(n_pos * (n - n_neg) - n_neg * (p - n_pos), 2) / (p * n * (n_pos + n_neg) * (p + n - n_pos - n_neg)), 9) AS strength
    FROM counts, size
    WHERE p > 0 AND n > 0 AND n_pos * n <> n_neg * p
)
SELECT class_name, CAST(row_number() OVER (PARTITION BY class_name ORDER BY strength DESC, word) AS INT) AS rank, word, n_pos, n_neg, strength
FROM scored
QUALIFY rank <= 50
