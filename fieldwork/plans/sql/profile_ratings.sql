-- One-row profile of the ratings input.
SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE movie_id IS NULL) AS n_null_movie,
  count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
  count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_off_grid,
  count(*) FILTER (WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_valid,
  count(DISTINCT user_id) FILTER (WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_users,
  count(DISTINCT movie_id) FILTER (WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_movies,
  count(DISTINCT (user_id, movie_id)) FILTER (WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS n_pairs,
  min(rated_at) AS min_rated_at, max(rated_at) AS max_rated_at
FROM ratings
