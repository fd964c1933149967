"""Review-score metrics and report formatting over ``review_scores`` and ``reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.functions.format import percent
from fieldwork.operators import metrics as M
from fieldwork.operators.text import labelled_reviews
from fieldwork.plans.signals import window_accuracy
from fieldwork.session import checkpointed, run_folder, table
from fieldwork.sources.reports import write_report


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest score of each (review, model) joined to the review's 0/1 label."""
    preds = M.binary_predictions(table(spark, tables_dir, "review_scores"))
    labels = labelled_reviews(table(spark, tables_dir, "reviews")).select("review_id", "label")
    return preds.join(labels, "review_id")


def review_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled reviews each model classifies right (positive when p > 0.5)."""
    return M.accuracy(scored_reviews(spark, tables_dir))


def binary_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy per model, probabilities clipped."""
    return M.binary_log_loss(scored_reviews(spark, tables_dir))


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review and window accuracies to three decimals and as a percentage text."""
    acc = review_accuracy(spark, tables_dir).unionByName(window_accuracy(spark, tables_dir))
    return acc.select(
        "model_tag", F.round("accuracy", 3).alias("accuracy_3"), percent("accuracy", 2).alias("accuracy_pct")
    )


def best_epoch_by_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's best epoch by validation accuracy, and its accuracy on test reviews; all epochs are written too."""
    truth = labelled_reviews(table(spark, tables_dir, "reviews"))
    curves = M.accuracy_by_epoch(table(spark, tables_dir, "review_epoch_scores"), truth)
    written = write_report(curves, f"{run_folder(spark, 'epoch_accuracies')}/curves", ["model_tag", "epoch"])
    return M.best_epoch_by_accuracy(written)


def paired_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two review models, whether their accuracies on the same test reviews differ by more than chance."""
    scores = M.binary_predictions(table(spark, tables_dir, "review_scores").where(~F.isnan("prob_pos")))
    test = labelled_reviews(table(spark, tables_dir, "reviews")).where("split = 'test'").select("review_id", "label")
    return M.paired_comparison(checkpointed(scores.join(test, "review_id")))
