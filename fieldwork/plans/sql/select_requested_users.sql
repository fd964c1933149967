-- Requested users with valid ratings, at their first request, numbered in request order.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
firsts AS (
  SELECT user_id, request_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS k FROM report_requests WHERE user_id IS NOT NULL
  ) WHERE k = 1 AND user_id IN (SELECT user_id FROM valid)
)
SELECT user_id, request_id, CAST(row_number() OVER (ORDER BY requested_at, request_id) AS INTEGER) AS position FROM firsts
