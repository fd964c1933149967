"""Comparisons of models, epochs, optimizers and words against SQL, and two trained comparisons against their laws."""

import pytest

from fieldwork.operators import ratings as RT
from fieldwork.plans import activity, experiments, recommend, reference_sql, reviews, scores
from fieldwork.session import table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize(
    "job, keys",
    [
        (scores.best_epoch_by_scores, ["model_tag"]),
        (scores.paired_model_comparison, ["model_a", "model_b"]),
        (reviews.class_words, ["class_name", "rank"]),
        (experiments.optimizer_comparison, ["k", "optimizer"]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_sql(spark, sf001, job, keys):
    assert_same_rows(job(spark, sf001), duck(sf001), reference_sql(job.__name__), keys=keys)


def test_averages_are_those_of_older_ratings(spark, sf0001):
    cells = {}
    for r in RT.latest_ratings(table(spark, sf0001, "ratings")).where("rating > 0.5").collect():
        cells.setdefault(r.user_id, []).append((r.rated_at if r.rated_at is not None else -1, r.movie_id, (r.rating - 0.5) / 4.5))
    split = {u: (sorted(own)[len(own) - len(own) // 5 :], sorted(own)[: len(own) - len(own) // 5]) for u, own in cells.items()}
    train = [(m, v) for _, older in split.values() for _, m, v in older]
    mean = lambda values: sum(values) / len(values)
    overall, of_movie = mean([v for _, v in train]), {}
    for m, v in train:
        of_movie.setdefault(m, []).append(v)
    found = {r.user_id: r for r in recommend.recommender_against_averages(spark, sf0001).collect()}
    assert set(found) == {u for u, (hidden, _) in split.items() if hidden}
    for u, r in found.items():
        hidden, older = split[u]
        own = mean([v for *_, v in older])
        expected = [mean([(g(m) - v) ** 2 for _, m, v in hidden]) for g in (lambda m: overall, lambda m: own, lambda m: mean(of_movie.get(m, [overall])))]
        assert r.n_hidden == len(hidden) and [r.global_mse, r.user_mse, r.movie_mse] == pytest.approx(expected)
    error = lambda name: sum(r[name] * r.n_hidden for r in found.values())
    assert error("model_mse") < error("global_mse")


def test_people_are_classified_by_models_that_never_saw_them(spark, sf001):
    rows = activity.activity_for_new_people(spark, sf001).collect()
    folds = {}
    for r in rows:
        folds.setdefault(r.fold, set()).add(r.subject_id)
    people = {r.subject_id for r in rows}
    assert set(folds) <= {1, 2, 3, 4, 5} and sum(map(len, folds.values())) == len(people)
    assert max(map(len, folds.values())) - min(map(len, folds.values())) <= 1
    assert len({r.sample_id for r in rows}) == len(rows) and all(1 <= r.pred_label <= 9 for r in rows)
