"""Profiles against SQL; approximate jobs against exact counts within their error bounds."""

from collections import Counter

import pytest

from fieldwork.plans import profiles as P
from fieldwork.plans import reference_sql
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,keys", [("profile_reviews", ["split", "class_name"]), ("profile_ratings", None)])
def test_matches_sql(spark, sf001, con, name, keys):
    assert_same_rows(getattr(P, name)(spark, sf001), con, reference_sql(name), keys=keys)


def test_approx_profile_within_five_percent(spark, sf001, con):
    exact = con.sql(reference_sql("profile_ratings")).fetchall()[0]
    row = P.approx_profile_ratings(spark, sf001).collect()[0]
    assert row.n_valid == exact[4]
    for est, true in [(row.est_users, exact[5]), (row.est_movies, exact[6]), (row.est_pairs, exact[7])]:
        assert abs(est - true) <= 0.05 * true


def test_approx_vocab_counts_bounds(spark, sf001, con):
    tokens = con.sql(
        "WITH d AS (SELECT DISTINCT review_id, text FROM reviews WHERE split = 'train' AND class_name IN ('neg','pos') AND text IS NOT NULL) "
        "SELECT unnest(regexp_extract_all(regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
        "'[!-/:-@\\[-`{-~]', '', 'g'), '[^ \\t\\n\\v\\f\\r]+')) FROM d"
    ).fetchall()
    true = Counter(t for (t,) in tokens)
    total = sum(true.values())
    got = {r.token: r.est_count for r in P.approx_vocab_counts(spark, sf001).collect()}
    assert len(got) <= 19999
    for tok, est in got.items():
        assert true[tok] > 0
        assert abs(est - true[tok]) <= 0.001 * total
    ranked = sorted(true.values(), reverse=True)
    cut = ranked[19998] if len(ranked) >= 19999 else 0
    for tok, c in true.items():
        if c > cut + 0.002 * total:
            assert tok in got
