"""Accelerometer windows: labels, cleaning, reshaping, standardisation, weights and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldwork.functions.signals import (
    CHANNELS,
    STEPS,
    all_finite,
    has_shape,
    to_sequence,
    window_features,
    window_spectra,
)

N_CLASSES = 9


def distinct_windows(windows: DataFrame) -> DataFrame:
    """One row per sample_id (repeated rows of a sample are identical copies)."""
    return windows.dropDuplicates(["sample_id"])


def clean_windows(windows: DataFrame, channels: int = CHANNELS, steps: int = STEPS) -> DataFrame:
    """Distinct windows of the right length whose values are all finite."""
    return distinct_windows(
        windows.where(has_shape("channel_values", channels, steps) & all_finite("channel_values"))
    )


def window_problem():
    """Why a window cannot be used: ``null_values``, ``wrong_length`` or ``non_finite`` (else null)."""
    v = F.col("channel_values")
    return (
        F.when(v.isNull(), "null_values")
        .when(F.size(v) != CHANNELS * STEPS, "wrong_length")
        .when(~all_finite(v), "non_finite")
    )


def usable_labels(labels: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """``(sample_id, label)`` for samples whose distinct non-null labels are exactly one value in 1..n."""
    per = labels.where(F.col("label").isNotNull()).groupBy("sample_id").agg(
        F.min("label").alias("label"), F.max("label").alias("_hi")
    )
    return per.where((F.col("label") == F.col("_hi")) & F.col("label").between(1, n_classes)).select(
        "sample_id", "label"
    )


def attach_labels(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Windows with their usable label; labels of unknown samples are ignored."""
    return windows.join(usable_labels(labels), "sample_id")


def shift_labels(df: DataFrame, base: int = 1) -> DataFrame:
    """``class_idx = label - base`` for training and ``class_name = 'class_<label>'`` for display."""
    return df.withColumn("class_idx", (F.col("label") - base).cast("int")).withColumn(
        "class_name", F.concat(F.lit("class_"), F.col("label").cast("string"))
    )


def sequences(windows: DataFrame, channels: int = CHANNELS, steps: int = STEPS) -> DataFrame:
    """``(sample_id, sequence)`` time-major for windows of the right length (NaN passes through)."""
    ok = distinct_windows(windows.where(has_shape("channel_values", channels, steps)))
    return ok.select("sample_id", to_sequence("channel_values", channels, steps).alias("sequence"))


def channel_stats(clean: DataFrame, channels: int = CHANNELS, steps: int = STEPS) -> DataFrame:
    """Per channel: mean and population deviation over all windows and steps (0 becomes 1).

    The values are exploded and aggregated by channel; the partial aggregates
    combine inside each task, so only a few rows per task are shuffled.
    """
    cells = clean.select(F.posexplode("channel_values").alias("i", "v"))
    return (
        cells.groupBy(F.floor(F.col("i") / steps).cast("int").alias("channel"))
        .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
        .withColumn("std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
    )


def standardize_channels(clean: DataFrame, stats: DataFrame | None = None, steps: int = STEPS) -> DataFrame:
    """``(sample_id, z)``: every value z-scored with its channel's statistics.

    ``stats`` (from ``channel_stats``) may come from other rows, such as the
    training part only; by default they come from ``clean`` itself.
    """
    stats = stats if stats is not None else channel_stats(clean, steps=steps)
    table = stats.select(F.array_sort(F.collect_list(F.struct("channel", "mean", "std"))).alias("s")).scalar()
    # The statistics (one entry per channel) ride along as a column, so the
    # per-element lambda reads them without a subquery.
    z = F.transform(
        "channel_values",
        lambda x, i: (x - F.col("_stats")[F.floor(i / steps).cast("int")]["mean"])
        / F.col("_stats")[F.floor(i / steps).cast("int")]["std"],
    )
    return clean.withColumn("_stats", table).select("sample_id", z.alias("z"))


def class_weights(labelled: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Balanced weights ``N / (K * n_c)`` over the labels present, clipped to ``[lo, hi]``."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = labelled.select(F.count(F.lit(1))).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    w = total / (k * F.col("n"))
    return counts.select("label", "n", F.least(F.greatest(w, F.lit(lo)), F.lit(hi)).alias("weight"))


def sequence_features(clean: DataFrame, channels: int = CHANNELS, steps: int = STEPS) -> DataFrame:
    """``(sample_id, features)``: mean, deviation, range, mean absolute step and lag-1
    autocorrelation of each channel, computed row by row in generated code."""
    return clean.select("sample_id", window_features("channel_values", channels, steps).alias("features"))


def model_features(clean: DataFrame, channels: int = CHANNELS, steps: int = STEPS) -> DataFrame:
    """``(sample_id, features)`` for the activity classifier: the fifteen channel summaries
    followed by the spectral power of frequency bins 1..12 of each channel, since the
    activity shows in a window's dominant frequency more than in its summaries."""
    return clean.select(
        "sample_id",
        F.concat(
            window_features("channel_values", channels, steps), window_spectra("channel_values", channels, steps=steps)
        ).alias("features"),
    )


def samples_from_matrix(cells: DataFrame) -> DataFrame:
    """Feature-major cells ``(feature_idx, sample_id, value)`` to one row per sample.

    Each sample gathers its own values (a bounded list), sorted by feature index,
    so the result does not depend on cell order or partitioning.
    """
    return cells.groupBy("sample_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("feature_idx", "value"))), lambda s: s["value"]
        ).alias("channel_values")
    )


def profile_signals(windows: DataFrame, labels: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Totals of the window inputs (label null) plus one row per label 1..n with its usable windows."""
    dist = distinct_windows(windows)
    v = F.col("channel_values")
    width = F.when(v.isNotNull(), F.size(v))
    label_state = labels.where(F.col("label").isNotNull()).groupBy("sample_id").agg(
        F.min("label").alias("_lo"), F.max("label").alias("_hi")
    )
    per = dist.join(label_state, "sample_id", "left")
    in_range = F.col("_lo").between(1, n_classes) & F.col("_hi").between(1, n_classes)
    total_row = per.agg(
        F.lit(None).cast("int").alias("label"),
        windows.select(F.count(F.lit(1))).scalar().alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(v.isNull(), 1)).alias("n_null_values"),
        F.count(F.when(v.isNotNull() & (width != CHANNELS * STEPS), 1)).alias("n_wrong_length"),
        F.count(F.when(has_shape(v) & ~all_finite(v), 1)).alias("n_non_finite"),
        F.count(F.when(F.col("_lo").isNull(), 1)).alias("n_unlabelled"),
        F.count(F.when((F.col("_lo") != F.col("_hi")) | ~in_range, 1)).alias("n_conflict"),
        F.min(width).cast("int").alias("min_width"),
        F.max(width).cast("int").alias("max_width"),
    )
    usable = per.where((F.col("_lo") == F.col("_hi")) & in_range)
    counts = usable.groupBy(F.col("_lo").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("_n"))
    every = windows.sparkSession.range(1, n_classes + 1).select(F.col("id").cast("int").alias("label"))
    nothing = F.lit(None).cast("bigint")
    label_rows = every.join(F.broadcast(counts), "label", "left").select(
        "label",
        nothing.alias("n_rows"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_samples"),
        nothing.alias("n_null_values"),
        nothing.alias("n_wrong_length"),
        nothing.alias("n_non_finite"),
        nothing.alias("n_unlabelled"),
        nothing.alias("n_conflict"),
        F.lit(None).cast("int").alias("min_width"),
        F.lit(None).cast("int").alias("max_width"),
    )
    return total_row.unionByName(label_rows)
