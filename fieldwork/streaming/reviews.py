"""Encode reviews arriving as a stream with a vocabulary fitted once beforehand.

The vocabulary (at most 20,000 rows) is saved as a table before the stream
starts and broadcast to every micro-batch. Repeated rows of a review are dropped
by the stream's checkpointed de-duplication state, so each review is encoded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.operators.text import encode
from fieldwork.streaming.sink import batch_writer, read_batches

ENCODED_SCHEMA = "review_id bigint, token_ids array<int>"


def start(
    spark: SparkSession, source: str, schema, vocab_path: str, checkpoint: str, out_dir: str, max_files: int = 1
) -> StreamingQuery:
    """Start encoding the reviews of ``source`` with the vocabulary saved at ``vocab_path``."""
    vocab = spark.read.parquet(vocab_path)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
        .where(F.col("text").isNotNull())
        .select("review_id", "text")
        .dropDuplicates(["review_id"])
    )

    def encode_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return encode(batch, vocab)

    return (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out_dir, encode_batch))
        .trigger(availableNow=True)
        .start()
    )


def encoded(spark: SparkSession, out_dir: str) -> DataFrame:
    """All encoded reviews written so far."""
    return read_batches(spark, out_dir, ENCODED_SCHEMA + ", batch_id long").select("review_id", "token_ids")
