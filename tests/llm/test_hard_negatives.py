"""Hard negatives against a full scan, and the tree against all scores."""

import numpy as np

from fieldwork.llm.hard_negatives import best_in_range, hard_negatives


def expected(rows, positives=5, negatives=5):
    """Rows are (id, label, vector); every tenth id is an anchor."""
    out = []
    for a, label, vector in rows:
        if a % 10:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            fits = [(i, -n) for n, i, other in scores if other != label and 80 * -s <= 100 * -n <= 100 * -s][:negatives]
            out += [(a, p, rank, i, -s, n) for rank, (i, n) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows():
    """Vectors invented for the test: clusters, one very common vector, zeros, a rare and a lone label."""
    draw = np.random.default_rng(8)
    centres = draw.integers(-40, 40, (12, 5))
    rows = [(i, int(draw.integers(0, 4)), (centres[i % 12] + draw.integers(-3, 4, 5)).tolist()) for i in range(500)]
    rows += [(i, i % 3, [9, 9, 9, 9, 9]) for i in range(500, 700)]
    rows += [(i, 2, [0] * 5) for i in range(700, 720)] + [(720, 77, [1, 2, 3, 4, 5]), (731, 78, [20] * 5)]
    return rows


def test_negatives_equal_a_full_scan_for_every_block_size(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "vec_id long, label int, vector array<long>, query string, score double").repartition(4)
    for blocks in ({}, {"data_block": 100, "query_block": 20}):
        assert sorted(map(tuple, hard_negatives(table, "vec_id % 10 = 0", **blocks).collect())) == expected(rows)


def test_odd_rows_and_empty_table(spark):
    rows = [(0, 1, [2, 0]), (1, 1, [3, 0]), (2, 2, [3, 1]), (3, 2, [-3, 1])]
    odd = [(None, 1, [5, 5]), (5, None, [5, 5]), (6, 2, None), (7, 2, [3, None]), (8, 2, [3]), (2, 2, [3, 1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    assert [tuple(r) for r in hard_negatives(table, "vec_id % 10 = 0").collect()] == [(0, 1, 1, 2, 6, 6)]
    assert hard_negatives(table, "vec_id = 4").count() == 0
    assert hard_negatives(table.limit(0), "vec_id = 0").count() == 0


def test_scores_beyond_the_range_of_exact_doubles(spark):
    draw = np.random.default_rng(4)
    rows = [(i, i % 3, [int(x) for x in draw.integers(10**8, 10**9, 5)]) for i in range(80)]
    # A made-up pair whose scores differ by one in 10^18.
    rows += [(80, 1, [10**9, 1, 0, 0, 0]), (81, 1, [10**9, 0, 0, 0, 0]), (82, 2, [10**9, 0, 0, 0, 0]), (83, 2, [10**9, 1, 0, 0, 0]), (84, 2, [10**9, 2, 0, 0, 0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    assert sorted(map(tuple, hard_negatives(table, "vec_id % 10 = 0").collect())) == expected(rows)


def test_boxes_outside_the_range_are_not_opened():
    draw = np.random.default_rng(2)
    centres = draw.integers(-1000, 1000, (20, 8)).astype(float)
    vectors = np.repeat(centres, 100, axis=0) + draw.integers(-5, 6, (2000, 8))
    queries = vectors[::100]
    every = queries @ vectors.T
    high = np.sort(every, axis=1)[:, -150]
    low = 0.8 * high
    none = np.full(20, -1)
    best, _, compared = best_in_range(queries, low, high, none, np.arange(2000), vectors, lambda q, r: np.ones((len(q), len(r)), bool), 5, leaf=50)
    inside = np.where((every >= low[:, None]) & (every <= high[:, None]), every, -np.inf)
    assert (best == -np.sort(-inside, axis=1)[:, :5]).all()
    assert compared < every.size / 3
