"""Rating cells, indexes, request handling, scoring and error metrics.

Cells are coordinate rows ``(user_id, movie_id, value)``; the user-by-movie matrix
is never built densely. One movie may hold a large share of all ratings, so no
step groups by movie alone: per-pair aggregates combine map-side, and movie-side
tables are attached by size-checked broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from fieldwork.functions.ratings import clip01, dot, is_valid, on_grid, rescale, unscale
from fieldwork.operators.joins import sized_broadcast
from fieldwork.operators.ranking import global_rank

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with movie and rating present and the rating on the half-star grid."""
    return ratings.where(is_valid())


def invalid_reason():
    """Why a rating row is unusable: ``null_movie``, ``null_rating`` or ``off_grid`` (else null)."""
    return (
        F.when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~on_grid(), "off_grid")
    )


def rescaled(ratings: DataFrame) -> DataFrame:
    """Distinct valid rows with ``value = (rating - 0.5) / 4.5``."""
    return valid_ratings(ratings).select(*RATING_COLUMNS).distinct().withColumn("value", rescale())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The winning valid row per (user, movie): greatest rated_at (null oldest), then greater rating.

    Also counts the distinct valid rows of the pair. A per-pair aggregate: partial
    results combine before the shuffle, and no single movie lands in one task.
    """
    valid = valid_ratings(ratings)
    return valid.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_w"),
        F.count_distinct(F.struct("rating", "rated_at")).alias("n_versions"),
    ).select(
        "user_id",
        "movie_id",
        F.col("_w.rating").alias("rating"),
        F.col("_w.rated_at").alias("rated_at"),
        "n_versions",
    )


def interaction_matrix(ratings: DataFrame) -> DataFrame:
    """One rescaled value per (user, movie) from its winning rating; 0.5 stars give 0.0."""
    return latest_ratings(ratings).select("user_id", "movie_id", rescale().alias("value"))


def observed(cells: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Cells that count as rated: value above 0 (so 0.5 stars counts as unrated)."""
    return cells.where(F.col("value") > 0) if zero_is_missing else cells


def unscaled(cells: DataFrame) -> DataFrame:
    """Add ``stars`` back from the model scale."""
    return cells.withColumn("stars", unscale("value"))


def dense_indexes(ratings: DataFrame) -> DataFrame:
    """``(kind, id, idx)``: users and movies of valid ratings numbered in ascending id order."""
    valid = valid_ratings(ratings)
    users = global_rank(valid.select(F.col("user_id").alias("id")).distinct(), ["id"], out="idx")
    movies = global_rank(valid.select(F.col("movie_id").alias("id")).distinct(), ["id"], out="idx")
    return users.select(F.lit("user").alias("kind"), "id", "idx").unionByName(
        movies.select(F.lit("movie").alias("kind"), "id", "idx")
    )


def index_interactions(cells: DataFrame, indexes: DataFrame) -> DataFrame:
    """Swap raw ids for dense indexes (the raw ids are kept beside them)."""
    users = indexes.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    movies = indexes.where(F.col("kind") == "movie").select(
        F.col("id").alias("movie_id"), F.col("idx").alias("movie_idx")
    )
    return (
        cells.join(users, "user_id")
        .join(sized_broadcast(movies), "movie_id")
        .select("user_idx", "movie_idx", "user_id", "movie_id", "value")
    )


def rated_users(ratings: DataFrame) -> DataFrame:
    """Distinct users having a valid rating."""
    return valid_ratings(ratings).select("user_id").distinct()


def select_requested_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requested users that exist, once each at their first request, with a 1-based position.

    Requests are ordered by ``(requested_at, request_id)``.
    """
    firsts = (
        requests.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .join(users, "user_id", "left_semi")
        .select("user_id", F.col("_first.requested_at").alias("_at"), F.col("_first.request_id").alias("request_id"))
    )
    ranked = global_rank(firsts, ["_at", "request_id"], out="_pos")
    return ranked.select("user_id", "request_id", (F.col("_pos") + 1).cast("int").alias("position"))


def unknown_requested_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requested users with no valid rating, with their number of request rows."""
    return (
        requests.where(F.col("user_id").isNotNull())
        .join(users, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def candidate_movies(ratings: DataFrame) -> DataFrame:
    """Movies that can be recommended: those present in valid ratings (not the whole catalogue)."""
    return valid_ratings(ratings).select("movie_id").distinct()


def unseen_items(users: DataFrame, movies: DataFrame, rated: DataFrame, movies_per_block: int = 4096) -> DataFrame:
    """Every (user, movie) pair of ``users`` x ``movies`` that is not a rated cell.

    The result has ``|users| x |movies|`` rows minus the rated ones by definition, so
    this lists candidates for a short request list only; reports over all users use
    the blocked top-n scorer in ``fieldwork.operators.recommend`` instead.

    The movies are listed in blocks. A user meets a block together with the user's own
    ratings in it, so the pairs are written out where they are made and never shuffled.
    """
    spark = users.sparkSession
    blocks = max(1, math.ceil(movies.count() / movies_per_block))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).alias("_block")
    offered = movies.groupBy(block).agg(F.collect_list(F.struct("movie_id")).alias("_offered"))
    wanted = users.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_block"))
    own = rated.join(sized_broadcast(users.select("user_id")), "user_id", "left_semi")
    seen = own.groupBy("user_id", block).agg(F.collect_set("movie_id").alias("_seen"))
    # A few small rows turn into very many, so the number of tasks is given.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    meet = wanted.join(seen, ["user_id", "_block"], "left").repartition(tasks, "user_id", "_block").join(sized_broadcast(offered), "_block")
    pairs = meet.select("user_id", "_seen", F.inline("_offered"))
    return pairs.where(~F.coalesce(F.array_contains("_seen", F.col("movie_id")), F.lit(False))).select("user_id", "movie_id")


def attach_titles(movie_ids: DataFrame, catalogue: DataFrame, prefix: str = "Movie_") -> DataFrame:
    """Catalogue title of each movie, or ``Movie_<id>`` when the catalogue lacks it."""
    titles = catalogue.select("movie_id", "title")
    return movie_ids.join(sized_broadcast(titles), "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("title"), F.concat(F.lit(prefix), F.col("movie_id").cast("string"))).alias("title")
    )


def predict_ratings(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``score`` (dot product of the factors) and ``pred`` (score clipped to [0, 1])."""
    uf = user_factors.select("user_id", F.col("factors").alias("_uf"))
    mf = item_factors.select("movie_id", F.col("factors").alias("_mf"))
    scored = pairs.join(uf, "user_id").join(sized_broadcast(mf), "movie_id")
    return scored.withColumn("score", dot("_uf", "_mf")).withColumn("pred", clip01("score")).drop("_uf", "_mf")


def masked_mse(scored: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """One row: rated cells and their mean squared error on the 0..1 scale (0.0 when none)."""
    rated = observed(scored, zero_is_missing)
    return rated.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.avg(F.pow(F.col("pred") - F.col("value"), 2)), F.lit(0.0)).alias("mse"),
    )


def per_user_mse(scored: DataFrame, users: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Per user: rated cells and mean squared error in stars, null when the user has none."""
    rated = observed(scored, zero_is_missing).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg(F.pow(unscale("pred") - unscale("value"), 2)).alias("mse_stars"),
    )
    return users.join(rated, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells"), "mse_stars"
    )
