-- Users and movies of valid ratings numbered in ascending id order.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx FROM (SELECT DISTINCT user_id FROM valid)
UNION ALL
SELECT 'movie', movie_id, row_number() OVER (ORDER BY movie_id) - 1 FROM (SELECT DISTINCT movie_id FROM valid)
