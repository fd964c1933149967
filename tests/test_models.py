"""Model-job laws on the test tables and on planted data built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.models import signals as SM
from fieldwork.operators import signals as SG
from fieldwork.plans import activity as A


def test_sequence_classifier_beats_majority(spark, sf001):
    out = A.fit_sequence_classifier(spark, sf001)
    rows = out.collect()
    assert rows
    assert all(abs(sum(r.probs) - 1) < 1e-9 and len(r.probs) == 9 for r in rows)
    assert len({r.sample_id for r in rows}) == len(rows)
    acc = sum(r.pred_label == r.label for r in rows) / len(rows)
    labels = [r.label for r in rows]
    majority = max(labels.count(c) for c in set(labels)) / len(rows)
    assert acc > majority


def test_planted_sine_windows_learnable(spark):
    # Made-up windows: a sine of frequency label + 1 on every channel.
    rows = []
    for i in range(900):
        label = i % 9 + 1
        t = np.arange(151)
        wave = np.sin(2 * np.pi * (label + 1) * t / 151 + 0.7 * i)
        rows.append((i, label, [float(v) for v in np.concatenate([wave, wave, wave + 9.81])]))
    df = spark.createDataFrame(rows, "sample_id long, label int, channel_values array<double>")
    feats = SG.model_features(df)
    data = SM.training_rows(feats, df.select("sample_id", "label"))
    train, test = data.where(F.col("sample_id") % 5 != 0), data.where(F.col("sample_id") % 5 == 0)
    pred = SM.predict(SM.fit(train), test)
    acc = pred.agg(F.avg((F.col("pred_label") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_activity_report_shape(spark, sf001):
    rows = A.activity_classification_report(spark, sf001).collect()
    assert [r.label for r in rows] == list(range(1, 10))
    assert len({r.accuracy for r in rows}) == 1
    for r in rows:
        for v in (r.precision, r.recall, r.f1, r.accuracy):
            assert 0.0 <= v <= 1.0


def test_reloaded_activity_model_scores_alike(spark, sf001):
    rows = A.model_save_reload(spark, sf001).collect()
    assert len({r.sample_id for r in rows}) == len(rows) > 0
    assert all(r.same and r.pred_label == r.reloaded_pred_label and 1 <= r.pred_label <= 9 for r in rows)
