"""Softmax classifier trained round by round, so that each round can be validated and resumed.

MLlib's logistic regression runs to its end in one call and cannot start from given
weights. Here a round is one pass over all rows: every task sums the gradient and the
losses of its rows, Spark adds up the sums, and the driver, which holds nothing but the
weights, takes one step of the Adam method.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, functions as F

# Adam's usual decay rates, and the length of a step for standardised features.
DECAY, SQUARE_DECAY, STEP = 0.9, 0.999, 0.05
_SUMS = 4


@dataclass
class Softmax:
    """Weights of every class for standardised features, the last entry being the intercept."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    rounds: int = 0
    moment: np.ndarray | None = None
    square: np.ndarray | None = None
    measured: dict[str, np.ndarray] = field(default_factory=dict)

    def scores(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The standardised features with a column of ones, and the logarithms of all class probabilities."""
        inputs = np.hstack([(features - self.mean) / self.deviation, np.ones((len(features), 1))])
        raw = inputs @ self.weights.T
        raw -= raw.max(axis=1, keepdims=True)
        return inputs, raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))


def untrained(rows: DataFrame, classes: int) -> Softmax:
    """Equal probabilities for all classes; features are scaled by their mean and deviation in ``rows``."""
    found = rows.select(Summarizer.metrics("mean", "std").summary(F.col("features")).alias("s")).select("s.*").first()
    mean, deviation = found["mean"].toArray(), found["std"].toArray()
    return Softmax(mean, np.where(deviation > 0, deviation, 1.0), np.zeros((classes, len(mean) + 1)))


def measured(model: Softmax, rows: DataFrame) -> Softmax:
    """``model`` with its sums over ``rows``, by part.

    ``rows`` has part, features (a vector), class_idx and weight. The sums are those of the
    weights, weighted losses, losses and right answers, then the gradient, then the rows.
    """
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, group in batch.groupby("part"):
                inputs, logs = model.scores(np.stack(group["features"].to_numpy()))
                label, weight = group["class_idx"].to_numpy(np.int64), group["weight"].to_numpy(np.float64)
                every = np.arange(len(label))
                loss, error = -logs[every, label], np.exp(logs)
                right = (error.argmax(axis=1) == label).sum()
                error[every, label] -= 1
                gradient = (error * weight[:, None]).T @ inputs
                own = np.concatenate([[weight.sum(), (weight * loss).sum(), loss.sum(), right], gradient.ravel(), [len(label)]])
                sums[part] = sums.get(part, 0) + own
        yield pd.DataFrame({"part": list(sums), "sums": list(sums.values())})

    arrays = rows.select("part", vector_to_array("features").alias("features"), "class_idx", "weight")
    partial = arrays.mapInPandas(run, "part string, sums array<double>").withColumn("sums", array_to_vector("sums"))
    total = partial.groupBy("part").agg(Summarizer.sum(F.col("sums")).alias("sums")).collect()
    return replace(model, measured={r.part: r.sums.toArray() for r in total})


def metrics(model: Softmax, part: str) -> dict[str, float]:
    """Weighted and plain mean cross-entropy and the share of right answers in a measured part; NaN if it has no rows."""
    if part not in model.measured:
        return dict.fromkeys(("weighted_loss", "loss", "accuracy"), float("nan"))
    weights, weighted, loss, right, *_, n = model.measured[part]
    return {"weighted_loss": weighted / weights, "loss": loss / n, "accuracy": right / n}


def next_round(model: Softmax, part: str = "train") -> Softmax:
    """One step against the gradient that was measured on ``part``."""
    sums = model.measured[part]
    gradient = (sums[_SUMS:-1] / sums[0]).reshape(model.weights.shape)
    rounds = model.rounds + 1
    moment = DECAY * (0 if model.moment is None else model.moment) + (1 - DECAY) * gradient
    square = SQUARE_DECAY * (0 if model.square is None else model.square) + (1 - SQUARE_DECAY) * gradient**2
    step = STEP * (moment / (1 - DECAY**rounds)) / (np.sqrt(square / (1 - SQUARE_DECAY**rounds)) + 1e-8)
    return replace(model, weights=model.weights - step, rounds=rounds, moment=moment, square=square, measured={})


def save(model: Softmax, spark: SparkSession, path: str) -> None:
    """Write the weights, the scale of the features and the state of the training, from which it can go on."""
    none = np.zeros_like(model.weights)
    state = [none if m is None else m for m in (model.moment, model.square)]
    row = (model.rounds, model.mean.tolist(), model.deviation.tolist(), model.weights.tolist(), *[m.tolist() for m in state])
    schema = "rounds int, mean array<double>, deviation array<double>, weights array<array<double>>, moment array<array<double>>, square array<array<double>>"
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> Softmax:
    """Read a model written by ``save``."""
    row = spark.read.parquet(path).first()
    return Softmax(*[np.array(row[c]) for c in ("mean", "deviation", "weights")], row.rounds, np.array(row.moment), np.array(row.square))
