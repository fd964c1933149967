-- Cosine of every two movies that share a user, over their newest valid rating of each user.
WITH cells AS (
    SELECT user_id, movie_id, (rating - 0.5) / 4.5 AS value
    FROM ratings
    WHERE movie_id IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
),
rated AS (SELECT * FROM cells WHERE value > 0),
norms AS (SELECT movie_id, sum(value * value) AS norm FROM rated GROUP BY movie_id),
pairs AS (
    SELECT x.movie_id, y.movie_id AS similar_id, sum(x.value * y.value) AS dot, count(*) AS n_users
    FROM rated x JOIN rated y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY x.movie_id, y.movie_id
),
scored AS (
    SELECT p.movie_id, similar_id, round(least(dot / sqrt(a.norm * b.norm), 1), 9) AS similarity, n_users
    FROM pairs p JOIN norms a ON a.movie_id = p.movie_id JOIN norms b ON b.movie_id = similar_id
)
SELECT movie_id, CAST(row_number() OVER best AS INT) AS rank, similar_id, similarity, n_users
FROM scored
WINDOW best AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_id DESC)
QUALIFY rank <= 5
