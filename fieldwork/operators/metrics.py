"""Classification metrics over scored rows, computed as aggregates per model.

Scores arrive per (item, model) possibly re-scored; the latest scoring wins. All
metrics are grouped aggregates whose partial results combine before the shuffle,
and the per-class tables they build from have at most classes x classes rows per
model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fieldwork.functions.signals import argmax_position
from fieldwork.operators.joins import cached_broadcast

EPS = 1e-7


def latest_scores(scores: DataFrame, key: str, value: str) -> DataFrame:
    """Per (key, model_tag) the row with the latest ``scored_at``; ties to the greater value.

    Rows with a null ``value`` are dropped first.
    """
    return (
        scores.where(F.col(value).isNotNull())
        .groupBy(key, "model_tag")
        .agg(F.max(F.struct("scored_at", value)).alias("_w"))
        .select(key, "model_tag", F.col(f"_w.{value}").alias(value))
    )


def argmax_predictions(window_scores: DataFrame) -> DataFrame:
    """``(sample_id, model_tag, pred_label, max_prob)`` from the latest probability vectors."""
    latest = latest_scores(window_scores, "sample_id", "probs")
    return latest.select(
        "sample_id",
        "model_tag",
        (argmax_position("probs") + 1).cast("int").alias("pred_label"),
        F.array_max("probs").alias("max_prob"),
    )


def binary_predictions(review_scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(review_id, model_tag, prob_pos, pred)`` with ``pred = prob_pos > threshold``."""
    latest = latest_scores(review_scores, "review_id", "prob_pos")
    return latest.withColumn("pred", (F.col("prob_pos") > threshold).cast("int"))


def accuracy(scored: DataFrame, label: str = "label", pred: str = "pred", by: str = "model_tag") -> DataFrame:
    """``(by, n, accuracy)``: rows scored and the share predicted right."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(pred) == F.col(label)).cast("double")).alias("accuracy")
    )


def _clip(p):
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))


def binary_log_loss(scored: DataFrame, label: str = "label", prob: str = "prob_pos", by: str = "model_tag") -> DataFrame:
    """``(by, n, log_loss)``: mean of ``-(y ln p + (1 - y) ln(1 - p))`` with p clipped to [1e-7, 1 - 1e-7]."""
    p = _clip(F.col(prob))
    y = F.col(label)
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss")
    )


def multiclass_log_loss(scored: DataFrame, weights: DataFrame | None = None, by: str = "model_tag") -> DataFrame:
    """``(by, n, log_loss, weighted_log_loss)`` from ``probs`` and a 1-based ``label``.

    The weighted loss divides the weighted sum by the row count, not the weight sum;
    labels absent from ``weights`` weigh 1.0.
    """
    p = _clip(F.get(F.col("probs"), F.col("label") - 1))
    rows = scored.withColumn("_nll", -F.log(p))
    if weights is not None:
        rows = rows.join(cached_broadcast(weights.select("label", F.col("weight").alias("_w"))), "label", "left")
        w = F.coalesce(F.col("_w"), F.lit(1.0))
    else:
        w = F.lit(1.0)
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_nll").alias("log_loss"),
        (F.sum(w * F.col("_nll")) / F.count(F.lit(1))).alias("weighted_log_loss"),
    )


def confusion_matrix(scored: DataFrame, classes: list[int], by: str = "model_tag") -> DataFrame:
    """``(by, label, pred_label, n)`` over the full class x class grid, zeros included."""
    counts = scored.groupBy(by, "label", "pred_label").agg(F.count(F.lit(1)).alias("n"))
    return full_grid(counts, classes, by)


def full_grid(counts: DataFrame, classes: list[int], by: str = "model_tag") -> DataFrame:
    """Spread ``(by, label, pred_label, n)`` counts over every class pair of each model, zeros included.

    The grid is generated per model by exploding a literal array, not by a join.
    """
    grid = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("pred_label")) for a in classes for b in classes])
    cells = counts.select(by).distinct().select(by, F.explode(grid).alias("_c")).select(
        by, F.col("_c.label").alias("label"), F.col("_c.pred_label").alias("pred_label")
    )
    return cells.join(counts, [by, "label", "pred_label"], "left").select(
        by, "label", "pred_label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(scored: DataFrame, by: str = "model_tag") -> DataFrame:
    """Per model and class: precision, recall, F1 and support, with accuracy, macro and weighted F1.

    Classes are the labels occurring as true or predicted; a ratio with a zero
    denominator is 0. Works from the confusion counts, at most classes x classes
    rows per model.
    """
    counts = scored.groupBy(by, "label", "pred_label").agg(F.count(F.lit(1)).alias("n"))
    support = counts.groupBy(by, "label").agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(by, F.col("pred_label").alias("label")).agg(F.sum("n").alias("predicted"))
    hits = counts.where(F.col("label") == F.col("pred_label")).groupBy(by, "label").agg(F.sum("n").alias("tp"))
    per = (
        support.join(predicted, [by, "label"], "full")
        .join(hits, [by, "label"], "left")
        .select(
            by,
            "label",
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("tp", F.lit(0)).alias("tp"),
        )
    )
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    per = per.withColumn("f1", f1.cast("double"))
    model = Window.partitionBy(by)
    total = F.sum("support").over(model)
    return per.select(
        by,
        F.col("label").cast("int").alias("label"),
        "precision",
        "recall",
        "f1",
        "support",
        (F.sum("tp").over(model) / total).alias("accuracy"),
        F.avg("f1").over(model).alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")).over(model) / total).alias("weighted_f1"),
    )


def accuracy_by_epoch(epoch_scores: DataFrame, truth: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(model_tag, epoch, val_accuracy, test_accuracy, n_val, n_test)`` of reviews scored after every epoch.

    ``truth`` is ``(review_id, split, label)``; its train reviews validate and its test
    reviews test. ``n_val`` and ``n_test`` count the reviews that a model scored in any epoch.
    Accuracies are shares of these, so an epoch gains nothing by leaving reviews out.
    """
    usable = epoch_scores.where(F.col("prob_pos").isNotNull() & ~F.isnan("prob_pos"))
    latest = usable.groupBy("model_tag", "epoch", "review_id").agg(F.max(F.struct("scored_at", "prob_pos"))["prob_pos"].alias("_p"))
    judged = latest.join(truth.select("review_id", "split", "label"), "review_id")
    right = (F.col("_p") > threshold).cast("int") == F.col("label")
    parts = {"val": F.col("split") == "train", "test": F.col("split") == "test"}
    totals = judged.groupBy("model_tag").agg(*[F.count_distinct(F.when(own, F.col("review_id"))).alias(f"n_{part}") for part, own in parts.items()])
    hits = judged.groupBy("model_tag", "epoch").agg(*[F.count_if(own & right).alias(f"_{part}") for part, own in parts.items()])
    shares = [F.when(F.col(f"n_{part}") > 0, F.col(f"_{part}") / F.col(f"n_{part}")).alias(f"{part}_accuracy") for part in parts]
    return hits.join(totals, "model_tag").select("model_tag", "epoch", *shares, "n_val", "n_test")


def best_epoch_by_accuracy(curves: DataFrame) -> DataFrame:
    """The epoch of ``accuracy_by_epoch`` with the highest validation accuracy of each model, the earliest on ties."""
    best = F.min(F.struct((-F.col("val_accuracy")).alias("_v"), "epoch", "val_accuracy", "test_accuracy")).alias("_b")
    found = curves.where("n_val > 0").groupBy("model_tag", "n_val", "n_test").agg(best)
    return found.select("model_tag", F.col("_b.epoch").alias("best_epoch"), "_b.val_accuracy", "_b.test_accuracy", "n_val", "n_test")


def paired_comparison(scored: DataFrame, key: str = "review_id", least_z: float = 1.96) -> DataFrame:
    """Whether two models differ by more than chance on the rows that both scored (McNemar's test).

    ``scored`` has ``key``, model_tag, label and pred, one row for each model and key. Only
    rows that one model gets right and the other wrong tell them apart: ``z`` is their
    difference over its deviation if both models were equally good.
    """
    rows = scored.select(key, "model_tag", (F.col("label") == F.col("pred")).alias("right"))
    a = rows.select(key, F.col("model_tag").alias("model_a"), F.col("right").alias("_a"))
    b = rows.select(key, F.col("model_tag").alias("model_b"), F.col("right").alias("_b"))
    both = a.join(b, key).where("model_a < model_b")
    counts = both.groupBy("model_a", "model_b").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("_a") & F.col("_b")).alias("both_right"),
        F.count_if(F.col("_a") & ~F.col("_b")).alias("only_a"),
        F.count_if(~F.col("_a") & F.col("_b")).alias("only_b"),
    )
    differ = F.col("only_a") + F.col("only_b")
    z = F.when(differ == 0, 0.0).otherwise((F.col("only_a") - F.col("only_b")) / F.sqrt(differ))
    better = F.when(F.col("z") > least_z, F.col("model_a")).when(F.col("z") < -least_z, F.col("model_b"))
    return counts.withColumn("z", z).withColumn("better", better)
