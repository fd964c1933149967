-- Interaction cells with dense user and movie indexes.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), win AS (SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS w FROM valid) WHERE w = 1),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM valid)),
movies AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM (SELECT DISTINCT movie_id FROM valid))
SELECT u.user_idx, m.movie_idx, w.user_id, w.movie_id, (w.rating - 0.5) / 4.5 AS value
FROM win w JOIN users u USING (user_id) JOIN movies m USING (movie_id)
