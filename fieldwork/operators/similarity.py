"""Items that the same users rate alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# A user's movies are compared in parts of about this many, each with all movies of the user.
MOVIES_PER_PART = 512


def similar_movies(rated: DataFrame, n: int = 5, movies_per_part: int = MOVIES_PER_PART) -> DataFrame:
    """``(movie_id, rank, similar_id, similarity, n_users)``: the ``n`` movies most like each movie.

    ``rated`` is ``(user_id, movie_id, value)`` with positive values. The similarity of two
    movies is the cosine of their columns in the user-by-movie matrix, and ``n_users`` counts
    the users who rated both. It is rounded to 9 decimals; ties go to the larger id. Movies
    that share no user are not compared.

    Only pairs of movies that a user has rated are ever formed, and their products are summed
    before the shuffle. The pairs of a very active user are dealt to several tasks.
    """
    norms = rated.groupBy("movie_id").agg(F.sum(F.col("value") * F.col("value")).alias("norm"))
    rows = rated.select("user_id", "movie_id", "value", F.count("*").over(Window.partitionBy("user_id")).alias("_n"))
    parts = F.ceil(F.col("_n") / movies_per_part)
    one = rows.select("user_id", F.pmod(F.xxhash64("movie_id"), parts).alias("_part"), F.col("movie_id").alias("a"), F.col("value").alias("_va"))
    all_of_user = rows.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"), F.col("movie_id").alias("b"), F.col("value").alias("_vb"))
    both = one.join(all_of_user, ["user_id", "_part"]).where("a < b")
    sums = both.groupBy("a", "b").agg(F.sum(F.col("_va") * F.col("_vb")).alias("_dot"), F.count("*").alias("n_users"))

    norm = lambda end: norms.select(F.col("movie_id").alias(end), F.col("norm").alias(f"_norm_{end}"))
    cosine = F.round(F.least(F.col("_dot") / F.sqrt(F.col("_norm_a") * F.col("_norm_b")), F.lit(1.0)), 9)
    pairs = sums.join(norm("a"), "a").join(norm("b"), "b").select("a", "b", cosine.alias("similarity"), "n_users")
    ends = [F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_id")) for x, y in (("a", "b"), ("b", "a"))]
    directed = pairs.select(F.inline(F.array(*ends)), "similarity", "n_users")
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("similar_id"))
    ranked = directed.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("movie_id", "rank", "similar_id", "similarity", "n_users")
