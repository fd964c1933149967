"""Rating jobs: validation, the interaction matrix, indexes, splits and request handling.

Every job reads ``ratings`` (and where named ``movies`` and ``report_requests``)
from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldwork.operators import ratings as RT
from fieldwork.operators.splits import assign_batches as _assign_batches
from fieldwork.operators.splits import ordered_split
from fieldwork.session import table
from fieldwork.sources.merge import upsert_in_batches


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ratings")


def rescale_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid rating rows with their 0..1 model value."""
    return RT.rescaled(_ratings(spark, tables_dir))


def interaction_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model value per (user, movie), the newest rating winning."""
    return RT.interaction_matrix(_ratings(spark, tables_dir))


def unscale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction values mapped back to stars."""
    return RT.unscaled(RT.interaction_matrix(_ratings(spark, tables_dir)))


def observed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that count as rated (0.5-star winners count as unrated)."""
    return RT.observed(RT.interaction_matrix(_ratings(spark, tables_dir)))


def dense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and movies of valid ratings numbered 0..n-1 in ascending id order."""
    return RT.dense_indexes(_ratings(spark, tables_dir))


def index_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction cells with dense user and movie indexes."""
    ratings = _ratings(spark, tables_dir)
    return RT.index_interactions(RT.interaction_matrix(ratings), RT.dense_indexes(ratings))


def _user_split(ratings: DataFrame) -> DataFrame:
    return ordered_split(RT.rated_users(ratings), "user_id", 0.8, idx="user_idx")


def ordered_user_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 80% of users by id train, the rest validate; whole users are held out."""
    return _user_split(_ratings(spark, tables_dir)).select("user_id", "user_idx", "part")


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training users shuffled into batches of 32 for epoch 1, incomplete tail dropped."""
    train = _user_split(_ratings(spark, tables_dir)).where(F.col("part") == "train").select("user_id")
    return _assign_batches(train, "user_id", 32, seed=0, epoch=1).select("user_id", "batch")


def select_requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested users that have ratings, in first-request order."""
    requests = table(spark, tables_dir, "report_requests")
    return RT.select_requested_users(requests, RT.rated_users(_ratings(spark, tables_dir)))


def unknown_requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested users that have no valid rating."""
    requests = table(spark, tables_dir, "report_requests")
    return RT.unknown_requested_users(requests, RT.rated_users(_ratings(spark, tables_dir)))


def unseen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate movies of each requested user: present in ratings, not rated by the user."""
    ratings = _ratings(spark, tables_dir)
    requested = RT.select_requested_users(table(spark, tables_dir, "report_requests"), RT.rated_users(ratings))
    rated = RT.observed(RT.interaction_matrix(ratings))
    return RT.unseen_items(requested, RT.candidate_movies(ratings), rated)


def attach_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of every rated movie, ``Movie_<id>`` when uncatalogued."""
    ratings = _ratings(spark, tables_dir)
    return RT.attach_titles(RT.candidate_movies(ratings), table(spark, tables_dir, "movies"))


def ratings_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state rating table keyed by (user, movie), merged from all valid ratings."""
    return upsert_in_batches(spark, _ratings(spark, tables_dir))
