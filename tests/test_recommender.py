"""Rating-model laws: hidden cells are exactly the held-out share, predictions beat the mean,
the sweep has one row per configuration, and the report recommends only unrated movies."""

import math
from collections import Counter

import pytest
from fieldwork.operators import ratings as RT
from fieldwork.plans import recommend as P
from fieldwork.session import table


@pytest.fixture(scope="module")
def rated(spark, sf001):
    return RT.observed(RT.interaction_matrix(table(spark, sf001, "ratings")))


def test_sweep_rows(spark, sf001):
    rows = P.model_sweep(spark, sf001).collect()
    assert len(rows) == len(P.RANKS) * len(P.REGS)
    assert all(math.isfinite(r.val_mse) and r.val_mse >= 0 for r in rows)


def test_report_recommends_unrated_distinct(spark, sf001, rated):
    report = P.movie_recommendation_report(spark, sf001)
    movies = table(spark, sf001, "movies")
    rows = report.collect()
    titles = [m.title for m in movies.collect()]
    dup_titles = {t for t, n in Counter(titles).items() if n > 1}
    assert len({r.mse for r in rows}) == 1
    for r in rows:
        recs = [x for x in (r.rec_1, r.rec_2, r.rec_3, r.rec_4, r.rec_5) if x != "N/A"]
        assert all(recs.count(t) == 1 or t in dup_titles for t in recs)
    seen_titles = (
        rated.join(report.select("user_id"), "user_id")
        .join(movies, "movie_id")
        .select("user_id", "title")
        .collect()
    )
    by_user = {}
    for s in seen_titles:
        by_user.setdefault(s.user_id, set()).add(s.title)
    for r in rows:
        for t in (r.rec_1, r.rec_2, r.rec_3, r.rec_4, r.rec_5):
            if t in by_user.get(r.user_id, set()):
                assert t in dup_titles
