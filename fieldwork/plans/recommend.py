"""Recommender jobs: fit, sweep, validated training and the movie recommendation report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fieldwork.functions.ratings import clip01, rescale
from fieldwork.models import recommender as RM
from fieldwork.models.validation import HISTORY_SCHEMA, fit_with_validation as _fit_with_validation
from fieldwork.operators import ratings as RT
from fieldwork.operators.joins import sized_broadcast
from fieldwork.operators.recommend import popularity_rank, top_n_unseen
from fieldwork.operators.report import recommendation_table
from fieldwork.operators.similarity import similar_movies as _similar_movies
from fieldwork.operators.splits import ordered_split
from fieldwork.session import checkpointed, run_folder, table
from fieldwork.sources.reports import write_report, write_reports_by

RANKS = (50, 75, 100)
REGS = (0.05, 0.1)


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.observed(RT.interaction_matrix(table(spark, tables_dir, "ratings")))


def fit_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a rank-50 model for the hidden 20% of each user's rated cells."""
    split = RM.split_cells(_rated(spark, tables_dir))
    model = RM.fit_als(split.train, 50, 0.1)
    return RM.predict_cells(model, split.hidden, split.train_mean).select("user_id", "movie_id", "value", "pred")


def model_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of every rank x regularisation configuration; the summary is written as CSV."""
    split = RM.split_cells(_rated(spark, tables_dir))
    rows, _ = RM.sweep(split, RANKS, REGS)
    summary = spark.createDataFrame(rows, RM.SWEEP_SCHEMA)
    return write_report(summary, run_folder(spark, "model_sweep"), ["k", "reg"])


def fit_with_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating model trained round by round (one more ALS sweep per round), stopped on target 0.1
    or 100 rounds without improvement; the history is written and returned."""
    split = RM.split_cells(_rated(spark, tables_dir))
    split.train.persist()
    split.hidden.persist()
    base = RM.baseline(split.train)

    def fit_round(epoch, _previous):
        return RM.fit_als(split.train, 50, 0.1, max_iter=epoch, base=base)

    def evaluate(model):
        train = RM.mse(RM.predict_cells(model, split.train, split.train_mean)).first()[0]
        val = RM.mse(RM.predict_cells(model, split.hidden, split.train_mean)).first()[0]
        return train, val

    outcome = _fit_with_validation(fit_round, evaluate, patience=100, target=0.1)
    folder = run_folder(spark, "recommender_training")
    RM.save(outcome.best_model, f"{folder}/best_model")
    history = spark.createDataFrame(outcome.history, HISTORY_SCHEMA)
    return write_report(history, f"{folder}/history", ["epoch"])


def _unseen(model: RM.RatingModel, ids: tuple[DataFrame, DataFrame], users: DataFrame, movies: DataFrame, rated: DataFrame) -> DataFrame:
    """Each user's five best movies by ``model`` that are not among the user's ``rated`` cells.

    ``ids`` are the model's users and movies with their numbers. Users and movies that it
    has no factors for count as average ones, so every movie can be recommended.
    """
    wanted = RM.factors_or_average(users.select("user_id").distinct(), RM.user_factors(model, ids[0]), model.als.rank, 1.0)
    offered = RM.factors_or_average(movies.select("movie_id"), RM.movie_factors(model, ids[1]), model.als.rank, 0.0)
    return top_n_unseen(wanted, offered, rated.select("user_id", "movie_id"), 5)


class _Reports:
    """What the recommendation reports of several models share: a sweep, the requested users, and titles."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        ratings = table(spark, tables_dir, "ratings")
        self.split = RM.split_cells(RT.observed(RT.interaction_matrix(ratings)))
        self.rows, self.models = RM.sweep(self.split, RANKS, REGS)
        write_report(spark.createDataFrame(self.rows, RM.SWEEP_SCHEMA), f"{folder}/sweep_summary", ["k", "reg"])
        users, requests = RT.rated_users(ratings), table(spark, tables_dir, "report_requests")
        RT.unknown_requested_users(requests, users).write.parquet(f"{folder}/unknown_users")
        self.requested = RT.select_requested_users(requests, users)
        self.movies = RT.candidate_movies(ratings)
        self.titles = RT.attach_titles(self.movies, table(spark, tables_dir, "movies"))

    def report(self, config: tuple[int, float]) -> DataFrame:
        """Five unseen titles for each requested user by one model of the sweep, and its error over all rated cells."""
        model, split = self.models[config], self.split
        cells = split.train.unionByName(split.hidden)
        error = RM.mse(RM.predict_cells(model, cells, split.train_mean)).select(F.col("mse").alias("error"))
        recs = _unseen(model, (split.users, split.movies), self.requested, self.movies, cells)
        return recommendation_table(self.requested, recs, self.titles, 5, global_error=error)


def movie_recommendation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep, keep the best model, and report five unseen titles plus its error for each requested user.

    Writes the sweep summary, the unknown requested users and the report under one
    run folder.
    """
    folder = run_folder(spark, "movie_recommendations")
    reports = _Reports(spark, tables_dir, folder)
    report = reports.report(RM.best_config(reports.rows))
    return write_report(report, f"{folder}/report", ["position"], single_file=False).drop("position")


def recommendation_report_per_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation report once for each latent size, by the best model of that size.

    Writes one folder of CSV files for each k, the winning configurations, the sweep
    summary and the unknown requested users under one run folder.
    """
    folder = run_folder(spark, "recommendations_per_k")
    reports = _Reports(spark, tables_dir, folder)
    winners = [RM.best_config([row for row in reports.rows if row[0] == k]) for k in RANKS]
    write_report(spark.createDataFrame(winners, "k int, reg double"), f"{folder}/winners", ["k"])
    every = [reports.report(config).withColumn("k", F.lit(config[0])) for config in winners]
    written = write_reports_by(reduce(DataFrame.unionByName, every), f"{folder}/reports", ["k"], ["position"])
    return written.select("k", *[c for c in written.columns if c not in ("k", "position")])


def recommend_for_new_users(spark: SparkSession, tables_dir: str, share: float = 0.8, rank: int = 50, reg: float = 0.1) -> DataFrame:
    """Five unseen movies for every user that the rating model was not fitted to.

    The first ``share`` of the users by id are fitted. The others get factors from their own
    ratings while those of the movies stay fixed, so the model need not be trained again
    when users join. Their mean squared error on rated cells is written beside the result.
    ``score`` is the predicted value before it is clipped to 0..1.
    """
    cells = checkpointed(RT.interaction_matrix(table(spark, tables_dir, "ratings")))
    parts = checkpointed(ordered_split(cells.select("user_id").distinct(), "user_id", share))
    rated = RT.observed(cells)
    fitted = rated.join(parts.where(F.col("part") == "train"), "user_id", "left_semi")
    new_users = parts.where(F.col("part") == "val").select("user_id")
    own = rated.join(new_users, "user_id", "left_semi")

    _, movies, train = RM.index_cells(fitted)
    model = RM.fit_als(checkpointed(train), rank, reg)
    known = checkpointed(RM.movie_factors(model, movies))
    levels, factors = (checkpointed(part) for part in RM.fold_in_users(model, own, known, reg))
    users = RM.factors_or_average(new_users, factors, rank, 1.0)
    offered = RM.factors_or_average(cells.select("movie_id").distinct(), known, rank, 0.0)
    level = F.coalesce("level", F.lit(model.mean))

    folder = run_folder(spark, "new_users")
    scored = RT.predict_ratings(own, users, offered).join(levels, "user_id", "left").withColumn("pred", clip01(F.col("score") + level))
    write_report(RT.masked_mse(scored), f"{folder}/error", ["mse"])

    recs = top_n_unseen(users, offered, own, 5).join(levels, "user_id", "left")
    titles = RT.attach_titles(offered.select("movie_id"), table(spark, tables_dir, "movies"))
    found = recs.join(sized_broadcast(titles), "movie_id").select("user_id", "rank", "movie_id", "title", (F.col("score") + level).alias("score"))
    found.write.parquet(f"{folder}/recommendations")
    return spark.read.schema(found.schema).parquet(f"{folder}/recommendations")


def recommendation_hits(spark: SparkSession, tables_dir: str, rank: int = 50, reg: float = 0.1) -> DataFrame:
    """Where the movie that each user rated last stands in what would have been recommended before.

    Each user's newest rated cell is hidden, and two lists are made from all others: the
    rating model's, and the movies with most ratings. A place from 1 to 5 counts as a hit,
    others are null. The share of users with a hit is written for each list.
    """
    ratings = table(spark, tables_dir, "ratings")
    latest = RT.latest_ratings(ratings).select("user_id", "movie_id", "rated_at", rescale().alias("value"))
    rated = checkpointed(RT.observed(latest))
    last = F.max(F.struct("rated_at", "movie_id"))["movie_id"].alias("hidden_movie_id")
    hidden = checkpointed(rated.groupBy("user_id").agg(last, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    is_hidden = hidden.withColumnRenamed("hidden_movie_id", "movie_id")
    train = checkpointed(rated.join(is_hidden, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "value"))
    movies = RT.candidate_movies(ratings)

    users, numbered, cells = RM.index_cells(train)
    model = RM.fit_als(checkpointed(cells), rank, reg)
    by_model = _unseen(model, (users, numbered), hidden, movies, train).select("user_id", F.col("movie_id").alias("hidden_movie_id"), F.col("rank").alias("model_rank"))
    by_count = popularity_rank(hidden, train, movies)

    found = hidden.join(by_count, "user_id").join(by_model, ["user_id", "hidden_movie_id"], "left")
    places = found.select("user_id", "hidden_movie_id", F.when(F.col("place") <= 5, F.col("place")).cast("int").alias("popular_rank"), "model_rank")
    folder = run_folder(spark, "recommendation_hits")
    places.write.parquet(f"{folder}/places")
    places = spark.read.schema(places.schema).parquet(f"{folder}/places")
    share = lambda place: F.avg(F.col(place).isNotNull().cast("double"))
    write_report(places.agg(share("popular_rank").alias("popular"), share("model_rank").alias("model")), f"{folder}/hit_share", ["popular"])
    return places


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five movies that the same users rated most like each movie."""
    return _similar_movies(_rated(spark, tables_dir), 5)


def recommender_against_averages(spark: SparkSession, tables_dir: str, rank: int = 50, reg: float = 0.1) -> DataFrame:
    """Each user's newest fifth of ratings predicted by the rating model and by three plain averages.

    One row for each user with a hidden cell: mean squared errors of the overall mean, the
    user's mean, the movie's mean and the model, all from the other cells. The errors over
    all hidden cells are written beside the result.
    """
    latest = RT.latest_ratings(table(spark, tables_dir, "ratings")).select("user_id", "movie_id", "rated_at", rescale().alias("value"))
    rated = checkpointed(RT.observed(latest))
    _, _, numbered = RM.index_cells(rated)
    user = Window.partitionBy("user_id")
    newest = F.row_number().over(user.orderBy(F.desc_nulls_last("rated_at"), F.desc("movie_id")))
    is_hidden = rated.select("user_id", "movie_id", (newest <= F.floor(F.count("*").over(user) / 5)).alias("hidden"))
    cells = checkpointed(numbered.join(is_hidden, ["user_id", "movie_id"]))
    train, hidden = cells.where("not hidden"), cells.where("hidden")

    model = RM.fit_als(train, rank, reg)
    means = {"user": train.groupBy("user_id").agg(F.avg("value").alias("user")), "movie": train.groupBy("movie_id").agg(F.avg("value").alias("movie"))}
    scored = RM.predict_cells(model, hidden).join(means["user"], "user_id", "left").join(sized_broadcast(means["movie"]), "movie_id", "left")
    overall = F.lit(model.mean)
    guesses = {"global": overall, "user": F.col("user"), "movie": F.coalesce("movie", overall), "model": F.col("pred")}
    scored = checkpointed(scored.select("user_id", *[F.pow(guess - F.col("value"), 2).alias(name) for name, guess in guesses.items()]))
    errors = [F.avg(name).alias(f"{name}_mse") for name in guesses]
    write_report(scored.agg(*errors), run_folder(spark, "recommender_against_averages"), ["global_mse"])
    return scored.groupBy("user_id").agg(F.count("*").alias("n_hidden"), *errors)
