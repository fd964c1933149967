"""Input profiles: counts of rows, keys, problems and value ranges per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fieldwork.functions.ratings import is_valid, on_grid

# White space for "blank" texts: Unicode white space, as in the Unicode token rule.
BLANK = r"(?U)^\s*$"


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Per (split, class): stored rows, distinct reviews, null and blank texts, text lengths."""
    stored = reviews.groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = reviews.dropDuplicates(["review_id"]).groupBy("split", "class_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null_text"),
        F.count(F.when(F.col("text").rlike(BLANK), 1)).alias("n_blank_text"),
        F.min(F.length("text")).cast("int").alias("min_chars"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
    )
    return stored.join(distinct, ["split", "class_name"]).select(
        "split", "class_name", "n_rows", "n_reviews", "n_null_text", "n_blank_text", "min_chars", "max_chars"
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """One row: stored rows, null and off-grid counts, valid rows, distinct users, movies and pairs, time range."""
    valid = is_valid()
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("movie_id").isNull(), 1)).alias("n_null_movie"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("n_null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~on_grid(), 1)).alias("n_off_grid"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(valid, F.col("movie_id"))).alias("n_movies"),
        F.count_distinct(F.when(valid, F.struct("user_id", "movie_id"))).alias("n_pairs"),
        F.min("rated_at").alias("min_rated_at"),
        F.max("rated_at").alias("max_rated_at"),
    )


def approx_profile_ratings(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact valid rows and HyperLogLog++ estimates of distinct users, movies and pairs.

    Each estimate keeps a fixed-size sketch per task and merges sketches, so memory
    does not grow with the number of distinct keys.
    """
    valid = ratings.where(is_valid())
    return valid.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.approx_count_distinct("user_id", rsd).alias("est_users"),
        F.approx_count_distinct("movie_id", rsd).alias("est_movies"),
        F.approx_count_distinct(F.xxhash64("user_id", "movie_id"), rsd).alias("est_pairs"),
    )
