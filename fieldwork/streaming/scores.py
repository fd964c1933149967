"""Confusion counts kept current as window scores arrive.

Scores are joined to the static label table. A streaming aggregation keeps, per
(sample, model), the latest scoring in the checkpointed state store: the greatest
``(scored_at, probs)``, so repeats and older scorings change nothing. Each
micro-batch writes the samples it touched, these are merged into a table of current
predictions, and the counts are taken from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.functions.signals import argmax_position
from fieldwork.operators.joins import cached_broadcast
from fieldwork.operators.metrics import full_grid
from fieldwork.operators.signals import usable_labels
from fieldwork.session import run_folder
from fieldwork.streaming.sink import batch_writer, updated_state

STATE_SCHEMA = "sample_id long, model_tag string, label int, pred_label int"


def start(
    spark: SparkSession, source: str, schema, labels: DataFrame, checkpoint: str, out_dir: str, max_files: int = 1
) -> StreamingQuery:
    """Start tracking the scores arriving in ``source`` against the static ``labels`` table."""
    usable = cached_broadcast(usable_labels(labels))
    scores = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    latest = (
        scores.where(F.col("probs").isNotNull())
        .join(usable, "sample_id")
        .groupBy("sample_id", "model_tag", "label")
        .agg(F.max(F.struct("scored_at", "probs"))["probs"].alias("probs"))
        .select("sample_id", "model_tag", "label", (argmax_position("probs") + 1).cast("int").alias("pred_label"))
    )
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out_dir))
        .trigger(availableNow=True)
        .start()
    )


def counts(spark: SparkSession, out_dir: str, state_dir: str, classes: list[int]) -> DataFrame:
    """Bring the current predictions in ``state_dir`` up to date, write the confusion counts beside them and read these.

    Every model seen has a count for each pair of ``classes``.
    """

    def newest(rows: DataFrame) -> DataFrame:
        last = F.max_by("pred_label", "batch_id").alias("pred_label")
        return rows.groupBy("sample_id", "model_tag", "label").agg(last)

    current = updated_state(spark, out_dir, state_dir, STATE_SCHEMA, newest)
    grid = full_grid(current.groupBy("model_tag", "label", "pred_label").agg(F.count("*").alias("n")), classes)
    path = run_folder(spark, "confusion_counts")
    grid.write.parquet(path)
    return spark.read.schema(grid.schema).parquet(path)
