"""Recommendations for new users, hits of hidden movies, and reports by latent size, on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import ratings as RT
from fieldwork.plans import recommend as P, reference_sql
from fieldwork.session import table
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def latest(spark, sf0001):
    """Newest valid rating of each user and movie, as (user_id, movie_id, rated_at, value)."""
    rows = RT.latest_ratings(table(spark, sf0001, "ratings")).collect()
    return [(r.user_id, r.movie_id, -1 if r.rated_at is None else r.rated_at, (r.rating - 0.5) / 4.5) for r in rows]


def test_similar_movies_match_sql(spark, sf001):
    assert_same_rows(P.similar_movies(spark, sf001), duck(sf001), reference_sql("similar_movies"), keys=["movie_id", "rank"])


def test_new_users_get_five_unrated_movies(spark, sf0001, latest):
    users = sorted({u for u, *_ in latest})
    new = set(users[len(users) * 8 // 10 :])
    rated = {(u, m) for u, m, _, v in latest if v > 0}
    movies = {m for _, m, *_ in latest}
    found = {}
    for r in P.recommend_for_new_users(spark, sf0001).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r)
    assert set(found) == new
    for user, rows in found.items():
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert all(r.movie_id in movies and (user, r.movie_id) not in rated for r in rows)
    fitted = [(m, v) for u, m, _, v in latest if u not in new and v > 0]
    mean = sum(v for _, v in fitted) / len(fitted)
    of_movie = {}
    for m, v in fitted:
        of_movie.setdefault(m, []).append(v)
    picked = [sum(of_movie[r.movie_id]) / len(of_movie[r.movie_id]) for rows in found.values() for r in rows if r.movie_id in of_movie]
    assert sum(picked) / len(picked) > mean


def test_popular_hits_equal_a_written_out_list(spark, sf0001, latest):
    rated = [(u, m, t) for u, m, t, v in latest if v > 0]
    by_user = {}
    for u, m, t in rated:
        by_user.setdefault(u, []).append((t, m))
    hidden = {u: max(own)[1] for u, own in by_user.items() if len(own) > 1}
    count = dict.fromkeys({m for _, m, *_ in latest}, 0)
    for u, m, _ in rated:
        count[m] += hidden.get(u) != m
    expected = {}
    for u, movie in hidden.items():
        own = {m for _, m in by_user[u]} - {movie}
        top = sorted((m for m in count if m not in own), key=lambda m: (-count[m], -m))[:5]
        expected[u] = (movie, top.index(movie) + 1 if movie in top else None)
    rows = P.recommendation_hits(spark, sf0001).collect()
    assert {r.user_id: (r.hidden_movie_id, r.popular_rank) for r in rows} == expected
    assert len(rows) == len(expected) and all(r.model_rank in (None, 1, 2, 3, 4, 5) for r in rows)
    assert any(r.model_rank for r in rows)


def test_report_for_each_latent_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(P, "RANKS", (4, 8))
    rows = P.recommendation_report_per_k(spark, sf0001)
    requests = table(spark, sf0001, "report_requests")
    users = requests.join(RT.rated_users(table(spark, sf0001, "ratings")), "user_id").select("user_id").distinct().count()
    assert rows.columns == ["k", "user_id", "rec_1", "rec_2", "rec_3", "rec_4", "rec_5", "mse"]
    about = {r.k: r for r in rows.groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users"), F.count_distinct("mse").alias("errors")).collect()}
    assert {k: (r.n, r.users, r.errors) for k, r in about.items()} == {k: (users, users, 1) for k in (4, 8)}
