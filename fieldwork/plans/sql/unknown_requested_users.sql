-- Requested users with no valid rating and their number of requests.
WITH valid AS (SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT user_id, count(*) AS n_requests FROM report_requests
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM valid)
GROUP BY user_id
