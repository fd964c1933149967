-- Newest valid rating per (user, movie), rescaled.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)), win AS (SELECT user_id, movie_id, rating, rated_at FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS w FROM valid) WHERE w = 1)
SELECT user_id, movie_id, (rating - 0.5) / 4.5 AS value FROM win
