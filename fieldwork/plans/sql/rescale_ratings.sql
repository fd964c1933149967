-- Distinct valid rows with value = (rating - 0.5) / 4.5.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT DISTINCT user_id, movie_id, rating, rated_at, (rating - 0.5) / 4.5 AS value FROM valid
