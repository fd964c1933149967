"""Profiles of the raw inputs, exact and in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators import profile as P
from fieldwork.operators import text as T
from fieldwork.operators.sketches import frequent_items
from fieldwork.session import table


def profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct reviews, null and blank texts and text lengths per split and class."""
    return P.profile_reviews(table(spark, tables_dir, "reviews"))


def profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, distinct keys and time range of the ratings input."""
    return P.profile_ratings(table(spark, tables_dir, "ratings"))


def approx_profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, movies and pairs of valid ratings, estimated with fixed-size sketches."""
    return P.approx_profile_ratings(table(spark, tables_dir, "ratings"))


def approx_vocab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19,999 most frequent training tokens with counts, from mergeable bounded summaries."""
    train = T.training_text(table(spark, tables_dir, "reviews"))
    tokens = T.token_rows(train, "ascii").select("token")
    return frequent_items(tokens, "token", 19999).select(F.col("item").alias("token"), "est_count")
