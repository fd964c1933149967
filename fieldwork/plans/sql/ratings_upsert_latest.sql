-- Current state per (user, movie): the newest valid row and the number of distinct valid rows.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), win AS (SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS w FROM valid) WHERE w = 1),
versions AS (SELECT user_id, movie_id, count(*) AS n_versions FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid) GROUP BY ALL)
SELECT w.user_id, w.movie_id, w.rating, w.rated_at, v.n_versions FROM win w JOIN versions v USING (user_id, movie_id)
