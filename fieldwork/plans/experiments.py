"""Experiment-table jobs over ``sweep_runs`` and ``training_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators import experiments as X
from fieldwork.session import run_folder, table
from fieldwork.sources.reports import write_report, write_reports_by

# Early-stopping settings: recommender runs stop on a validation error below 0.1
# or after 100 epochs without improvement; other runs after 20.
RECOMMENDER_PATIENCE, RECOMMENDER_TARGET = 100, 0.1
OTHER_PATIENCE = 20


def _runs(spark, tables_dir):
    return table(spark, tables_dir, "sweep_runs")


def _history(spark, tables_dir):
    return table(spark, tables_dir, "training_history")


def runs_below_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommender runs with validation error strictly below 0.1."""
    return X.runs_below_target(_runs(spark, tables_dir), "final_val_mse", 0.1)


def fill_model_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-run results with missing model names filled as 'TF-IDF'."""
    return X.fill_model_name(_runs(spark, tables_dir), "TF-IDF")


def pivot_sweep_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error by k and optimizer per sweep; cells claimed twice go to a conflict file."""
    runs = _runs(spark, tables_dir)
    X.shared_cells(runs).write.parquet(run_folder(spark, "sweep_cell_conflicts"))
    return X.pivot_results(runs)


def best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best recommender run of each sweep."""
    return X.best_run(_runs(spark, tables_dir))


def best_run_per_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best recommender run of each sweep and latent size."""
    return X.best_run_per_k(_runs(spark, tables_dir))


def append_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and signal run results appended by column name."""
    return X.append_results(_runs(spark, tables_dir))


def write_sweep_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender sweep summary written as one CSV and read back."""
    summary = X.sweep_summary(_runs(spark, tables_dir))
    return write_report(summary, run_folder(spark, "sweep_summary"), ["sweep_id", "k", "optimizer", "run_id"])


def write_winners_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best configuration per sweep and k, written one folder per k and read back."""
    winners = X.best_run_per_k(_runs(spark, tables_dir), canonical=False)
    return write_reports_by(winners, run_folder(spark, "winners_by_k"), ["k"], ["sweep_id"])


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running best validation loss of every run and the epoch reaching it."""
    return X.best_epoch(_history(spark, tables_dir)).select("run_id", "epoch", "val_loss", "best_val", "best_epoch")


def stop_settings(runs: DataFrame) -> DataFrame:
    """``(run_id, patience, target)`` by run family."""
    rec = F.col("family") == "recommender"
    return X.distinct_runs(runs).select(
        "run_id",
        F.when(rec, RECOMMENDER_PATIENCE).otherwise(OTHER_PATIENCE).alias("patience"),
        F.when(rec, F.lit(RECOMMENDER_TARGET)).alias("target"),
    )


def early_stop_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each run would stop early, with its best epoch and the reason."""
    best = X.best_epoch(_history(spark, tables_dir))
    return X.early_stop_point(best, stop_settings(_runs(spark, tables_dir)), OTHER_PATIENCE, None)


def plateau_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epochs where a plateau would halve the learning rate (patience 10, floor 1e-6)."""
    return X.plateau_events(_history(spark, tables_dir), patience=10, threshold=1e-4, factor=0.5, min_lr=1e-6)


def sweep_learning_rate_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learning rate of every run and epoch, halved whenever the validation loss has stalled for ten epochs."""
    return X.learning_rates(_history(spark, tables_dir), patience=10, threshold=1e-4, factor=0.5, min_lr=1e-6)


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy training and validation curves with each curve's final value."""
    return X.learning_curves(_history(spark, tables_dir))


def optimizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The optimizers compared over all recommender sweeps, for each latent size."""
    return X.optimizer_comparison(_runs(spark, tables_dir), _history(spark, tables_dir))
