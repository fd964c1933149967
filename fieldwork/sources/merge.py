"""Keyed merge of rating batches into a current-state table.

The target is the set of distinct valid versions ``(user, movie, rating, rated_at)``
seen so far, one row each; the current state per (user, movie) is an aggregate over
it: the winning version and the number of versions. Merging is a set union, so
merging the same batch twice changes nothing and batches may arrive in any order
or split. No pair's versions are ever gathered into one row or one task: the union
shuffles on all four columns, and the per-pair aggregate combines map-side, so a
pair with very many versions stays cheap. Each merge writes a new snapshot folder
of versions and of current state; invalid rows go to a quarantine folder with their
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators.ratings import RATING_COLUMNS, invalid_reason, valid_ratings
from fieldwork.session import run_folder

VERSIONS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def empty_target(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VERSIONS_SCHEMA)


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The versions of ``target`` together with the valid rows of ``batch``, each once."""
    new = valid_ratings(batch).select(*RATING_COLUMNS)
    return target.select(*RATING_COLUMNS).unionByName(new).distinct()


def current_state(versions: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at, n_versions)``: the newest version of each pair.

    Newest is the greatest ``rated_at`` (null oldest), ties to the greater rating.
    """
    return versions.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_w"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select(
        "user_id",
        "movie_id",
        F.col("_w.rating").alias("rating"),
        F.col("_w.rated_at").alias("rated_at"),
        "n_versions",
    )


def quarantine(batch: DataFrame) -> DataFrame:
    """Invalid rating rows with the reason they were refused."""
    return batch.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def merge_into(spark: SparkSession, target: DataFrame, batch: DataFrame, folder: str, step: int) -> DataFrame:
    """Merge one batch; write the versions, the current state and the quarantined rows.

    Returns the written versions snapshot, the target of the next merge.
    """
    snapshot = f"{folder}/versions/snapshot={step}"
    merge_latest(target, batch).write.mode("errorifexists").parquet(snapshot)
    versions = spark.read.parquet(snapshot)
    current_state(versions).write.mode("errorifexists").parquet(f"{folder}/current/snapshot={step}")
    quarantine(batch).write.mode("errorifexists").parquet(f"{folder}/quarantine/batch={step}")
    return versions


def upsert_in_batches(spark: SparkSession, ratings: DataFrame, batches: int = 2) -> DataFrame:
    """Merge ``ratings`` into a fresh target in ``batches`` hash-split batches.

    Returns the final current-state table ``(user_id, movie_id, rating, rated_at, n_versions)``.
    """
    folder = run_folder(spark, "ratings_upsert")
    target = empty_target(spark)
    for step in range(batches):
        part = ratings.where(F.pmod(F.xxhash64(*RATING_COLUMNS), F.lit(batches)) == step)
        target = merge_into(spark, target, part, folder, step)
    return spark.read.parquet(f"{folder}/current/snapshot={batches - 1}")
