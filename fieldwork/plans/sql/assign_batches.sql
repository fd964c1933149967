-- Training users ranked by md5('0:1:<user_id>') into batches of 32; the tail is dropped.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx, count(*) OVER () AS n FROM (SELECT DISTINCT user_id FROM valid)),
train AS (SELECT user_id FROM users WHERE user_idx < floor(n * 4 / 5)),
ranked AS (
  SELECT user_id, row_number() OVER (ORDER BY md5('0:1:' || CAST(user_id AS VARCHAR)), user_id) - 1 AS r, count(*) OVER () AS n FROM train
)
SELECT user_id, CAST(CASE WHEN n < 32 THEN 0 WHEN r < greatest(floor(n / 32), 1) * 32 THEN floor(r / 32) END AS INTEGER) AS batch
FROM ranked
