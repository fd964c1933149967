"""Activity-signal jobs over ``accel_windows``, ``accel_labels`` and ``window_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators import metrics as M
from fieldwork.operators import signals as SG
from fieldwork.operators.splits import stratified_split as _stratified
from fieldwork.session import run_folder, table

CLASSES = list(range(1, SG.N_CLASSES + 1))


def _windows(spark, tables_dir):
    return table(spark, tables_dir, "accel_windows")


def _labels(spark, tables_dir):
    return table(spark, tables_dir, "accel_labels")


def labelled_clean_windows(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean windows that carry exactly one usable label."""
    return SG.attach_labels(SG.clean_windows(windows), labels)


def attach_window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows joined to their usable activity label."""
    windows = SG.distinct_windows(_windows(spark, tables_dir))
    return SG.attach_labels(windows, _labels(spark, tables_dir)).select("sample_id", "subject_id", "label")


def shift_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels 1..9 as class indexes 0..8 with display names."""
    return SG.shift_labels(attach_window_labels(spark, tables_dir)).select(
        "sample_id", "label", "class_idx", "class_name"
    )


def to_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-major 151 x 3 sequences; null and wrong-length windows are quarantined to a file."""
    windows = _windows(spark, tables_dir)
    bad = SG.distinct_windows(windows).withColumn("reason", SG.window_problem()).where(
        F.col("reason").isin("null_values", "wrong_length")
    )
    bad.select("sample_id", "reason").write.parquet(run_folder(spark, "to_sequence_quarantine"))
    return SG.sequences(windows)


def standardize_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean windows z-scored per channel over all clean windows."""
    return SG.standardize_channels(SG.clean_windows(_windows(spark, tables_dir)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced, clipped weights of the activity classes present."""
    return SG.class_weights(labelled_clean_windows(_windows(spark, tables_dir), _labels(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 15% test part with exact per-label quotas."""
    labelled = labelled_clean_windows(_windows(spark, tables_dir), _labels(spark, tables_dir))
    split = _stratified(labelled.select("sample_id", "label"), "label", "sample_id", 0.15, 42)
    return split.select("sample_id", "label", "part")


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen summary features per clean window."""
    return SG.sequence_features(SG.clean_windows(_windows(spark, tables_dir)))


def profile_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of window problems and usable windows per label."""
    return SG.profile_signals(_windows(spark, tables_dir), _labels(spark, tables_dir))


def _scored_windows(spark, tables_dir):
    preds = M.argmax_predictions(table(spark, tables_dir, "window_scores"))
    return preds.join(SG.usable_labels(_labels(spark, tables_dir)), "sample_id")


def argmax_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted activity of every scored window per model."""
    return M.argmax_predictions(table(spark, tables_dir, "window_scores"))


def window_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled windows each model predicts right."""
    return M.accuracy(_scored_windows(spark, tables_dir), pred="pred_label")


def multiclass_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and class-weighted cross-entropy per model."""
    latest = M.latest_scores(table(spark, tables_dir, "window_scores"), "sample_id", "probs")
    scored = latest.where(F.size("probs") == SG.N_CLASSES).join(SG.usable_labels(_labels(spark, tables_dir)), "sample_id")
    return M.multiclass_log_loss(scored, class_weights(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full 9 x 9 confusion counts per model."""
    return M.confusion_matrix(_scored_windows(spark, tables_dir), CLASSES)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model."""
    return M.classification_report(_scored_windows(spark, tables_dir))
