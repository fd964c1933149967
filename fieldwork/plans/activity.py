"""Activity-classification jobs: a weighted classifier and the full per-class report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.models import signals as SM, softmax
from fieldwork.models.validation import fit_with_validation
from fieldwork.operators import metrics as M
from fieldwork.operators import signals as SG
from fieldwork.operators.joins import sized_broadcast
from fieldwork.operators.ranking import global_rank, seeded_hash
from fieldwork.operators.splits import stratified_split
from fieldwork.plans.signals import CLASSES
from fieldwork.session import checkpointed, run_folder, table
from fieldwork.sources.reports import write_report


def _inputs(spark, tables_dir):
    return table(spark, tables_dir, "accel_windows"), table(spark, tables_dir, "accel_labels")


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, class and weight of every labelled window, and whether it is in the train or test part."""
    windows, labels = _inputs(spark, tables_dir)
    clean = SG.clean_windows(windows)
    labelled = SG.attach_labels(clean, labels)
    parts = stratified_split(labelled.select("sample_id", "label"), "label", "sample_id", 0.15, 42)
    rows = SM.training_rows(SG.model_features(clean), labelled, SG.class_weights(labelled))
    return checkpointed(rows.join(parts.select("sample_id", "part"), "sample_id"))


def fit_sequence_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out windows scored by a class-weighted classifier trained on the 85% train part."""
    rows = _training_rows(spark, tables_dir)
    model = SM.fit(rows.where(F.col("part") == "train"))
    return SM.predict(model, rows.where(F.col("part") == "test")).select("sample_id", "label", "probs", "pred_label")


def activity_training_history(spark: SparkSession, tables_dir: str, rounds: int = 200, patience: int = 20) -> DataFrame:
    """Learning curves of a classifier that is validated after every round and stops when it no longer improves.

    One row for each round. The losses are mean cross-entropies, that of training weighted
    by class. The model of the best round is written beside the history, with all that is
    needed to train it further.
    """
    rows = _training_rows(spark, tables_dir).persist()
    start = softmax.measured(softmax.untrained(rows.where(F.col("part") == "train"), len(CLASSES)), rows)
    accuracies = []

    def evaluate(model: softmax.Softmax) -> tuple[float, float]:
        train, val = (softmax.metrics(model, part) for part in ("train", "test"))
        accuracies.append((train["accuracy"], val["accuracy"]))
        return train["weighted_loss"], val["loss"]

    def fit_round(_, previous: softmax.Softmax | None) -> softmax.Softmax:
        return softmax.measured(softmax.next_round(previous or start), rows)

    outcome = fit_with_validation(fit_round, evaluate, patience, rounds=rounds)
    folder = run_folder(spark, "activity_training")
    softmax.save(outcome.best_model, spark, f"{folder}/best_model")
    rows.unpersist()
    history = [(epoch, train, val, *map(float, accuracy), best) for (epoch, train, val, best), accuracy in zip(outcome.history, accuracies)]
    schema = "epoch int, train_loss double, val_loss double, train_accuracy double, val_accuracy double, is_best boolean"
    return write_report(spark.createDataFrame(history, schema), f"{folder}/history", ["epoch"])


def activity_for_new_people(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Every labelled window classified by a model that has seen nothing of the same person.

    People are dealt into folds; each fold is classified by a model fitted to the others,
    class weights included. The accuracy of each person and over all is written too.
    """
    windows, labels = _inputs(spark, tables_dir)
    clean = SG.clean_windows(windows)
    labelled = SG.attach_labels(clean, labels).select("sample_id", "subject_id", "label")
    people = labelled.select("subject_id").distinct().withColumn("_h", seeded_hash(5, "subject_id"))
    dealt = global_rank(people, ["_h", "subject_id"], out="_at").select("subject_id", (F.col("_at") % folds + 1).cast("int").alias("fold"))
    about = labelled.join(sized_broadcast(dealt), "subject_id")
    rows = checkpointed(about.join(SG.model_features(clean), "sample_id"))

    scored = []
    for fold in sorted(r.fold for r in dealt.select("fold").distinct().collect()):
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if others.isEmpty():
            continue
        features = lambda part: part.select("sample_id", "features")
        model = SM.fit(SM.training_rows(features(others), others, SG.class_weights(others)))
        scored.append(SM.predict(model, SM.training_rows(features(own), own)).select("sample_id", "pred_label"))
    predicted = reduce(DataFrame.unionByName, scored, spark.createDataFrame([], "sample_id long, pred_label int"))
    found = checkpointed(about.join(predicted, "sample_id").select("sample_id", "subject_id", "label", "fold", "pred_label"))
    per_person = found.rollup("subject_id").agg(F.count("*").alias("n"), F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("accuracy"))
    write_report(per_person, run_folder(spark, "activity_for_new_people"), ["subject_id"])
    return found


def balanced_weights(labelled: DataFrame, n_classes: int = 9, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """``N / (n_classes * n_c)`` clipped, with the class count fixed at ``n_classes``."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = labelled.select(F.count(F.lit(1))).scalar()
    w = total / (n_classes * F.col("n"))
    return counts.select("label", "n", F.least(F.greatest(w, F.lit(lo)), F.lit(hi)).alias("weight"))


def activity_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the held-out 15%, with accuracy.

    Quarantines unusable windows, standardises channels over all kept windows,
    writes the confusion matrix and the training history beside the report.
    """
    windows, labels = _inputs(spark, tables_dir)
    folder = run_folder(spark, "activity_report")
    usable = SG.usable_labels(labels)
    problems = (
        SG.distinct_windows(windows)
        .join(usable, "sample_id", "left")
        .withColumn("reason", F.coalesce(SG.window_problem(), F.when(F.col("label").isNull(), F.lit("unlabelled"))))
        .where(F.col("reason").isNotNull())
        .select("sample_id", "reason")
    )
    problems.write.parquet(f"{folder}/quarantine")

    clean = SG.clean_windows(windows)
    kept = clean.join(usable, "sample_id")
    z = SG.standardize_channels(kept).select("sample_id", F.col("z").alias("channel_values"))
    features = SG.model_features(z)
    parts = stratified_split(kept.select("sample_id", "label"), "label", "sample_id", 0.15, 42)
    rows = checkpointed(
        SM.training_rows(features, kept, balanced_weights(kept)).join(parts.select("sample_id", "part"), "sample_id")
    )
    model = SM.fit(rows.where(F.col("part") == "train"))
    history = [(i + 1, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    write_report(spark.createDataFrame(history, "epoch int, train_loss double"), f"{folder}/history", ["epoch"])

    scored = SM.predict(model, rows.where(F.col("part") == "test")).withColumn("model_tag", F.lit("activity"))
    scored = checkpointed(scored)
    write_report(M.confusion_matrix(scored, CLASSES), f"{folder}/confusion_matrix", ["label", "pred_label"])
    report = M.classification_report(scored)
    every = spark.range(1, len(CLASSES) + 1).select(F.col("id").cast("int").alias("label"))
    acc = scored.agg(F.avg((F.col("pred_label") == F.col("label")).cast("double"))).scalar()
    full = every.join(report, "label", "left").select(
        "label",
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        acc.alias("accuracy"),
    )
    return write_report(full, f"{folder}/report", ["label"])


def model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the activity model, save it with its channel statistics, reload both and score
    the held-out windows with the original and the reloaded pair side by side.

    ``same`` is true when the reloaded model gives the same class and probabilities.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    windows, labels = _inputs(spark, tables_dir)
    folder = run_folder(spark, "activity_model")
    kept = SG.clean_windows(windows).join(SG.usable_labels(labels), "sample_id")
    parts = stratified_split(kept.select("sample_id", "label"), "label", "sample_id", 0.15, 42)

    def rows_with(path: str) -> DataFrame:
        z = SG.standardize_channels(kept, spark.read.parquet(path)).select("sample_id", F.col("z").alias("channel_values"))
        return SM.training_rows(SG.model_features(z), kept, balanced_weights(kept)).join(
            parts.select("sample_id", "part"), "sample_id"
        )

    # The statistics are written first and read back, so the model is fitted with the saved ones.
    SG.channel_stats(kept).write.parquet(f"{folder}/channel_stats")
    rows = checkpointed(rows_with(f"{folder}/channel_stats"))
    model = SM.fit(rows.where(F.col("part") == "train"))
    model.write().save(f"{folder}/model")

    reloaded = LogisticRegressionModel.load(f"{folder}/model")
    first = SM.predict(model, rows.where(F.col("part") == "test"))
    second = SM.predict(reloaded, rows_with(f"{folder}/channel_stats").where(F.col("part") == "test"))
    both = first.join(
        second.select("sample_id", F.col("probs").alias("_p2"), F.col("pred_label").alias("reloaded_pred_label")),
        "sample_id",
    )
    diff = F.aggregate(F.zip_with("probs", "_p2", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda acc, x: F.greatest(acc, x))
    return both.select(
        "sample_id",
        "label",
        "pred_label",
        "reloaded_pred_label",
        ((F.col("pred_label") == F.col("reloaded_pred_label")) & (diff <= 1e-12)).alias("same"),
    )
