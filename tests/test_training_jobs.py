"""Validated training, saved classifiers, clean corpora and learning rates."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector

from fieldwork.models import softmax
from fieldwork.operators.experiments import latest_history, learning_rates
from fieldwork.plans import activity, experiments, reference_sql, reviews
from fieldwork.session import table
from tests.oracle import assert_same_rows, duck


def test_activity_history_keeps_its_laws(spark, sf001):
    rows = sorted(activity.activity_training_history(spark, sf001).collect())
    best = [r.epoch for r in rows if r.is_best]
    assert [r.epoch for r in rows] == list(range(1, len(rows) + 1)) and len(best) == 1
    assert len(rows) == min(200, best[0] + 20)
    assert best[0] == min((r.val_loss, r.epoch) for r in rows)[1]
    assert all(r.train_loss >= 0 and r.val_loss >= 0 and 0 <= r.train_accuracy <= 1 and 0 <= r.val_accuracy <= 1 for r in rows)
    assert rows[best[0] - 1].train_loss < rows[0].train_loss


def test_saved_classifier_goes_on_where_it_stopped(spark, tmp_path):
    # Made-up points of three classes around their own centres.
    draw = np.random.default_rng(0)
    points = [(i % 3, 1.0 + i % 3, "train" if i % 4 else "test", (draw.normal(size=4) + 3 * (np.arange(4) == i % 3)).tolist()) for i in range(400)]
    rows = spark.createDataFrame(points, "class_idx int, weight double, part string, f array<double>")
    rows = rows.withColumn("features", array_to_vector("f"))
    model = softmax.measured(softmax.untrained(rows, 3), rows)
    assert math.isclose(softmax.metrics(model, "test")["loss"], math.log(3))
    for _ in range(30):
        model = softmax.measured(softmax.next_round(model), rows)
    assert softmax.metrics(model, "test")["accuracy"] > 0.9

    x, label, weight = np.array([p[3] for p in points]), np.array([p[0] for p in points]), np.array([p[1] for p in points])
    train = np.array([p[2] == "train" for p in points])
    loss = -model.scores(x)[1][np.arange(400), label]
    assert math.isclose(softmax.metrics(model, "train")["weighted_loss"], (loss * weight)[train].sum() / weight[train].sum())

    softmax.save(model, spark, f"{tmp_path}/model")
    again = softmax.measured(softmax.load(spark, f"{tmp_path}/model"), rows)
    assert np.allclose(softmax.next_round(again).weights, softmax.next_round(model).weights)


def test_clean_corpus_matches_sql(spark, sf001):
    assert_same_rows(reviews.clean_review_corpus(spark, sf001), duck(sf001), reference_sql("clean_review_corpus"), keys=["review_id"])


def rates(losses, patience, rate=1e-3):
    best, wait, out = math.inf, 0, []
    for loss in losses:
        out.append(rate)
        if loss is None or math.isnan(loss):
            continue
        if loss < best - 1e-4:
            best, wait = loss, 0
        elif (wait := wait + 1) == patience:
            rate, wait = max(rate / 2, 1e-6), 0
    return out


def test_learning_rates_equal_a_loop(spark, sf001):
    runs = {}
    for r in latest_history(table(spark, sf001, "training_history")).orderBy("run_id", "epoch").collect():
        runs.setdefault(r.run_id, []).append((r.epoch, r.val_loss))
    expected = {(run, e): lr for run, rows in runs.items() for (e, _), lr in zip(rows, rates([v for _, v in rows], 10))}
    assert {(r.run_id, r.epoch): r.learning_rate for r in experiments.sweep_learning_rate_schedule(spark, sf001).collect()} == expected


def test_learning_rates_of_a_short_run(spark):
    losses = [0.5, 0.4, 0.4, 0.45, 0.3, 0.35, 0.31, 0.32, 0.05, None, math.nan]
    history = spark.createDataFrame([(1, e, v, 0) for e, v in enumerate(losses, 1)], "run_id long, epoch int, val_loss double, logged_at int")
    found = [r.learning_rate for r in learning_rates(history, patience=2).orderBy("epoch").collect()]
    assert found == rates(losses, 2) == [1e-3] * 4 + [5e-4] * 3 + [2.5e-4] * 4
