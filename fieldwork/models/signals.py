"""Activity classifiers on per-window summary features with MLlib logistic regression.

The sequence network of the original task is replaced by fifteen per-channel
summaries (mean, deviation, range, mean absolute step, lag-1 autocorrelation)
computed in generated code, and a class-weighted multinomial logistic regression;
MLlib's perceptron has no per-row weights, logistic regression does.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from fieldwork.functions.signals import argmax_position
from fieldwork.operators.joins import cached_broadcast


def training_rows(features: DataFrame, labels: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``(sample_id, label, class_idx, features vector, weight)`` ready for MLlib."""
    rows = features.join(labels.select("sample_id", "label"), "sample_id")
    if weights is not None:
        rows = rows.join(cached_broadcast(weights.select("label", "weight")), "label", "left")
        rows = rows.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    else:
        rows = rows.withColumn("weight", F.lit(1.0))
    return rows.select(
        "sample_id",
        "label",
        (F.col("label") - 1).cast("double").alias("class_idx"),
        array_to_vector("features").alias("features"),
        "weight",
    )


def fit(train: DataFrame, max_iter: int = 100, reg: float = 0.0) -> LogisticRegressionModel:
    """Weighted multinomial logistic regression on ``training_rows``."""
    lr = LogisticRegression(
        family="multinomial",
        labelCol="class_idx",
        featuresCol="features",
        weightCol="weight",
        maxIter=max_iter,
        regParam=reg,
    )
    return lr.fit(train)


def predict(model: LogisticRegressionModel, rows: DataFrame, n_classes: int = 9) -> DataFrame:
    """``(sample_id, label, probs, pred_label)``: ``n_classes`` probabilities and the 1-based best class.

    Classes never seen in training get probability 0.
    """
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability"))
    padded = F.concat(F.col("_p"), F.array_repeat(F.lit(0.0), F.lit(n_classes) - F.size("_p")))
    return scored.select(
        "sample_id",
        "label",
        F.slice(padded, 1, n_classes).alias("probs"),
    ).withColumn("pred_label", (argmax_position("probs") + 1).cast("int"))
