-- First floor(0.8 n) users by id train, the rest validate.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx, count(*) OVER () AS n FROM (SELECT DISTINCT user_id FROM valid))
SELECT user_id, user_idx, CASE WHEN user_idx < floor(n * 4 / 5) THEN 'train' ELSE 'val' END AS part FROM users
