-- Title of each rated movie, or Movie_<id> when the catalogue lacks it.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT v.movie_id, coalesce(m.title, 'Movie_' || CAST(v.movie_id AS VARCHAR)) AS title
FROM (SELECT DISTINCT movie_id FROM valid) v LEFT JOIN movies m USING (movie_id)
