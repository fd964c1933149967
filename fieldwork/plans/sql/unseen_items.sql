-- Movies present in valid ratings that a requested user has not rated (value > 0).
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), win AS (SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS w FROM valid) WHERE w = 1),
requested AS (SELECT DISTINCT user_id FROM report_requests WHERE user_id IN (SELECT user_id FROM valid)),
movies AS (SELECT DISTINCT movie_id FROM valid)
SELECT r.user_id, m.movie_id FROM requested r, movies m
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.user_id = r.user_id AND w.movie_id = m.movie_id AND w.rating > 0.5)
