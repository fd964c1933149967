"""Top-n scoring, fold-in and movie similarity against plain NumPy on rows built here."""

import numpy as np
import pandas as pd
import pytest
from fieldwork.operators.joins import is_small
from fieldwork.operators.ratings import unseen_items
from fieldwork.operators.similarity import similar_movies


def made_up_ratings(users=40, movies=60, seed=1):
    """Ratings invented for the test: user 0 has rated every movie, user 1 all but three."""
    draw = np.random.default_rng(seed)
    cells = {(u, m): int(draw.integers(1, 10)) / 9 for u in range(users) for m in draw.choice(movies, draw.integers(1, 12), replace=False).tolist()}
    cells |= {(0, m): 1.0 for m in range(movies)} | {(1, m): 0.5 for m in range(3, movies)}
    return [(u, m, v) for (u, m), v in cells.items()]


@pytest.mark.parametrize("movies_per_block", [4096, 7])
def test_unseen_pairs_are_not_shuffled(spark, movies_per_block):
    cells = made_up_ratings()
    rated = spark.createDataFrame(cells, "user_id long, movie_id long, value double")
    pairs = unseen_items(spark.range(30).toDF("user_id"), spark.range(60).toDF("movie_id"), rated, movies_per_block)
    seen = {(u, m) for u, m, _ in cells}
    assert sorted(map(tuple, pairs.collect())) == [(u, m) for u in range(30) for m in range(60) if (u, m) not in seen]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline" in plan and "LeftAnti" not in plan


@pytest.mark.parametrize("movies_per_part", [512, 4])
def test_similar_movies_equal_a_dense_product(spark, movies_per_part):
    rated = made_up_ratings(seed=5) + [(99, 500, 1.0)]
    matrix = np.zeros((100, 501))
    for u, m, v in rated:
        matrix[u, m] = v
    dots, users = matrix.T @ matrix, (matrix > 0).T.astype(int) @ (matrix > 0)
    expected = []
    for m in range(60):
        cosine = {o: round(min(dots[m, o] / np.sqrt(dots[m, m] * dots[o, o]), 1), 9) for o in range(60) if o != m and users[m, o]}
        order = sorted(cosine, key=lambda o: (-cosine[o], -o))[:5]
        expected += [(m, rank, o, cosine[o], users[m, o]) for rank, o in enumerate(order, 1)]
    found = similar_movies(spark.createDataFrame(rated, "user_id long, movie_id long, value double"), 5, movies_per_part)
    assert sorted(map(tuple, found.collect())) == expected


def test_size_check_counts_bytes(spark):
    wide = spark.createDataFrame([(i, [1.0] * 100, [["abc"]]) for i in range(10)], "id long, factors array<double>, names array<array<string>>")
    assert is_small(wide) and is_small(wide, 10, 8110)
    assert not is_small(wide, 9) and not is_small(wide, 10, 8109)
