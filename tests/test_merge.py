"""Laws of the keyed rating merge on small rows built here."""

import pandas as pd

from fieldwork.sources.merge import current_state, empty_target, merge_latest, quarantine

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"

ROWS = [
    (1, 10, 4.0, 100),
    (1, 10, 3.0, 200),  # newer: wins
    (1, 10, 3.0, 200),  # exact repeat: one version
    (1, 11, 2.0, None),  # null time is oldest
    (1, 11, 1.0, 50),
    (2, 10, 5.0, 300),
    (2, 10, 4.5, 300),  # same time: greater rating wins
    (2, 12, 7.0, 10),  # invalid rating: quarantined
    (3, None, 3.0, 10),  # no movie: quarantined
    (4, 13, None, 10),  # no rating: quarantined
] + [(5, 14, 0.5 * (1 + t % 10), t) for t in range(400)]  # one pair with many versions


def _state(df):
    return current_state(df).toPandas().sort_values(["user_id", "movie_id"]).reset_index(drop=True)


def _brute_force(rows):
    valid = {r for r in rows if r[1] is not None and r[2] is not None and r[2] in {0.5 * k for k in range(1, 11)}}
    out = []
    for key in sorted({(u, m) for u, m, _, _ in valid}):
        versions = [v for v in valid if (v[0], v[1]) == key]
        best = max(versions, key=lambda v: (v[3] is not None, v[3] or 0, v[2]))
        out.append((key[0], key[1], best[2], best[3], len(versions)))
    return pd.DataFrame(out, columns=["user_id", "movie_id", "rating", "rated_at", "n_versions"])


def test_merge_matches_brute_force(spark):
    batch = spark.createDataFrame(ROWS, SCHEMA)
    got = _state(merge_latest(empty_target(spark), batch))
    want = _brute_force(ROWS)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_merge_is_idempotent_and_order_free(spark):
    batch = spark.createDataFrame(ROWS, SCHEMA)
    once = merge_latest(empty_target(spark), batch)
    twice = merge_latest(once, batch)
    first, second = spark.createDataFrame(ROWS[::2], SCHEMA), spark.createDataFrame(ROWS[1::2], SCHEMA)
    forward = merge_latest(merge_latest(empty_target(spark), first), second)
    backward = merge_latest(merge_latest(empty_target(spark), second), first)
    base = _state(once)
    for other in (twice, forward, backward):
        pd.testing.assert_frame_equal(_state(other), base)


def test_invalid_rows_are_quarantined(spark):
    reasons = quarantine(spark.createDataFrame(ROWS, SCHEMA)).select("user_id", "reason").toPandas()
    assert sorted(reasons["user_id"]) == [2, 3, 4]
    assert reasons["reason"].notna().all()
