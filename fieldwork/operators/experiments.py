"""Sweep results and training histories: winners, pivots, appends and early-stopping analysis.

Run tables hold one row per training run; history tables one row per run and
epoch. Every per-run computation is a window or fold over one run's epochs (a
bounded list); no step orders a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Canonical spellings of the optimizers compared in recommender sweeps.
OPTIMIZERS = ["SGD", "Adam", "RMSprop", "Adagrad", "AdamW", "LBFGS"]

HISTORY_METRICS = ["train_loss", "val_loss", "train_accuracy", "val_accuracy"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (repeated rows of a run are identical)."""
    return runs.dropDuplicates(["run_id"])


def canonical_optimizer(c: Column | str = "optimizer") -> Column:
    """The canonical spelling of an optimizer name matched ignoring case; unknown names stay."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.when(F.lit(False), c)
    for name in OPTIMIZERS:
        out = out.when(F.lower(c) == name.lower(), F.lit(name))
    return out.otherwise(c)


def counted(c: Column | str) -> Column:
    """A metric counts when it is neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def family(runs: DataFrame, name: str) -> DataFrame:
    return runs.where(F.col("family") == name)


def runs_below_target(runs: DataFrame, metric: str = "final_val_mse", target: float = 0.1) -> DataFrame:
    """Recommender runs whose counted metric is strictly below ``target``."""
    rec = family(distinct_runs(runs), "recommender")
    return rec.where(counted(metric) & (F.col(metric) < target)).select(
        "run_id", "sweep_id", "k", canonical_optimizer().alias("optimizer"), metric
    )


def fill_model_name(runs: DataFrame, default: str = "TF-IDF") -> DataFrame:
    """Text runs with a missing model name given ``default`` (empty names stay)."""
    text = family(distinct_runs(runs), "text")
    return text.select(
        "run_id", "hidden_dim", "dropout", "max_epochs", "test_accuracy",
        F.coalesce(F.col("model_name"), F.lit(default)).alias("model_name"),
    )


def sweep_cells(runs: DataFrame, metric: str = "final_val_mse") -> DataFrame:
    """Per (sweep, k, optimizer): how many runs share the cell and the metric of a lone run."""
    rec = family(distinct_runs(runs), "recommender").where(F.col("k").isNotNull())
    return rec.groupBy("sweep_id", "k", canonical_optimizer().alias("optimizer")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.first(metric).alias("_m"),
        F.collect_list("run_id").alias("run_ids"),
    )


def pivot_results(runs: DataFrame, metric: str = "final_val_mse", digits: int = 4) -> DataFrame:
    """``(sweep_id, k, sgd, adam, ...)``: the metric of each optimizer to ``digits`` decimals.

    A cell is null when no run has it, its metric does not count, or several runs
    share it (those go to ``shared_cells``).
    """
    cells = sweep_cells(runs, metric).withColumn(
        "_v", F.when((F.col("n_runs") == 1) & counted("_m"), F.round("_m", digits))
    )
    wide = cells.groupBy("sweep_id", "k").pivot("optimizer", OPTIMIZERS).agg(F.first("_v"))
    return wide.select("sweep_id", "k", *[F.col(o).alias(o.lower()) for o in OPTIMIZERS])


def shared_cells(runs: DataFrame, metric: str = "final_val_mse") -> DataFrame:
    """Sweep cells that several runs claim, with their run ids."""
    return sweep_cells(runs, metric).where(F.col("n_runs") > 1).select(
        "sweep_id", "k", "optimizer", "n_runs", F.array_sort("run_ids").alias("run_ids")
    )


def _best(runs: DataFrame, by: list[str], metric: str, canonical: bool) -> DataFrame:
    rec = family(distinct_runs(runs), "recommender").where(counted(metric))
    opt = canonical_optimizer() if canonical else F.col("optimizer")
    best = rec.groupBy(*by).agg(
        F.min(F.struct(F.col(metric).alias("m"), "finished_at", "run_id", "k", opt.alias("optimizer"))).alias("_b")
    )
    return best.select(*by, *[F.col(f"_b.{c}").alias(c) for c in ("run_id", "k", "optimizer") if c not in by],
                       F.col("_b.m").alias(metric))


def best_run(runs: DataFrame, metric: str = "final_val_mse") -> DataFrame:
    """Per sweep, the recommender run with the lowest counted metric; ties to earliest finish, then run_id."""
    return _best(runs, ["sweep_id"], metric, True).select("sweep_id", "run_id", "k", "optimizer", metric)


def best_run_per_k(runs: DataFrame, metric: str = "final_val_mse", canonical: bool = True) -> DataFrame:
    """The same per (sweep, k) with k present."""
    rec = runs.where(F.col("k").isNotNull())
    return _best(rec, ["sweep_id", "k"], metric, canonical).select("sweep_id", "k", "run_id", "optimizer", metric)


def optimizer_comparison(runs: DataFrame, history: DataFrame, metric: str = "final_val_mse", target: float = 0.1) -> DataFrame:
    """Per latent size and optimizer: mean error and time, sweeps won, and epochs to a val_loss below ``target``."""
    rec = family(distinct_runs(runs), "recommender").where(F.col("k").isNotNull() & counted(metric))
    rec = rec.select("run_id", "k", canonical_optimizer().alias("optimizer"), metric, "train_time_s")
    reached = kept_epochs(history).where(F.col("val_loss") < target).groupBy("run_id").agg(F.min("epoch").alias("_reached"))
    about = rec.join(reached, "run_id", "left").groupBy("k", "optimizer").agg(
        F.count("*").alias("n_runs"),
        F.avg(metric).alias("mean_val_mse"),
        F.avg("train_time_s").alias("mean_time_s"),
        F.count("_reached").alias("n_reached"),
        F.avg("_reached").alias("mean_epochs"),
    )
    wins = best_run_per_k(runs, metric).groupBy("k", "optimizer").agg(F.count("*").alias("n_best"))
    return about.join(wins, ["k", "optimizer"], "left").select(
        "k", "optimizer", "n_runs", "mean_val_mse", "mean_time_s", F.coalesce("n_best", F.lit(0)).alias("n_best"), "n_reached", "mean_epochs"
    )


def append_results(runs: DataFrame) -> DataFrame:
    """Text and signal result rows in one table, matched by column name, repeats kept."""
    text = family(runs, "text").select("run_id", "hidden_dim", "dropout", "max_epochs", "test_accuracy", "model_name")
    signals = family(runs, "signals").select("run_id", "optimizer", "test_accuracy")
    return text.unionByName(signals, allowMissingColumns=True).select(
        "run_id", "hidden_dim", "dropout", "max_epochs", "test_accuracy", "model_name", "optimizer"
    )


def sweep_summary(runs: DataFrame) -> DataFrame:
    """Distinct recommender runs with their stored optimizer name and metrics."""
    return family(distinct_runs(runs), "recommender").select(
        "run_id", "sweep_id", "k", "optimizer", "final_val_mse", "train_time_s"
    )


def latest_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch): the latest logged row, ties to the smaller val_loss."""
    w = Window.partitionBy("run_id", "epoch").orderBy(F.desc("logged_at"), F.asc_nulls_last("val_loss"))
    return history.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def kept_epochs(history: DataFrame, metric: str = "val_loss") -> DataFrame:
    """Latest rows whose ``metric`` counts."""
    return latest_history(history).where(counted(metric))


def best_epoch(history: DataFrame, metric: str = "val_loss", mode: str = "min") -> DataFrame:
    """Running best of ``metric`` per run and the epoch that reached it (strict improvement only)."""
    kept = kept_epochs(history, metric)
    run = Window.partitionBy("run_id").orderBy("epoch")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    upto = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg = F.min if mode == "min" else F.max
    prev = agg(metric).over(before)
    better = (F.col(metric) < prev) if mode == "min" else (F.col(metric) > prev)
    improved = F.when(prev.isNull() | better, F.col("epoch"))
    return kept.select(
        "run_id", "epoch", metric, agg(metric).over(upto).alias("best_val"), improved.alias("_imp")
    ).withColumn("best_epoch", F.max("_imp").over(upto).cast("int")).drop("_imp")


def early_stop_point(
    best: DataFrame, settings: DataFrame, default_patience: int = 20, default_target: float | None = None
) -> DataFrame:
    """Where each run stops: first epoch with best below target, else patience exhausted, else its end.

    ``best`` comes from ``best_epoch``; ``settings`` is ``(run_id, patience, target)``
    with a null target meaning none. Runs missing from ``settings`` use the defaults.
    """
    rows = (
        best.join(settings, "run_id", "left")
        .withColumn("patience", F.coalesce(F.col("patience"), F.lit(default_patience)))
        .withColumn("target", F.coalesce(F.col("target"), F.lit(default_target).cast("double")))
    )
    on_target = F.col("target").isNotNull() & (F.col("best_val") < F.col("target"))
    on_patience = (F.col("epoch") - F.col("best_epoch")) >= F.col("patience")
    reason = F.when(on_target, "target").when(on_patience, "patience")
    stop = rows.withColumn("_r", reason).groupBy("run_id").agg(
        F.min(F.when(F.col("_r").isNotNull(), F.struct("epoch", "best_epoch", "best_val", "_r"))).alias("_s"),
        F.max(F.struct("epoch", "best_epoch", "best_val")).alias("_e"),
    )
    return stop.select(
        "run_id",
        F.coalesce("_s.epoch", "_e.epoch").cast("int").alias("stop_epoch"),
        F.coalesce("_s.best_epoch", "_e.best_epoch").cast("int").alias("best_epoch"),
        F.coalesce("_s.best_val", "_e.best_val").alias("best_val"),
        F.coalesce("_s._r", F.lit("end")).alias("reason"),
    )


def plateau_events(
    history: DataFrame,
    patience: int = 10,
    threshold: float = 1e-4,
    factor: float = 0.5,
    min_lr: float = 1e-6,
    start_lr: float = 1e-3,
    metric: str = "val_loss",
) -> DataFrame:
    """Epochs where a run's ``metric`` stalled for ``patience`` epochs and the rate would be cut.

    A fold over each run's kept epochs in order: ``best`` moves only when the value
    beats it by more than ``threshold`` (absolute); otherwise ``wait`` grows; on
    reaching ``patience`` with the rate above ``min_lr`` the rate becomes
    ``max(rate * factor, min_lr)``, an event is emitted and ``wait`` restarts.
    """
    kept = kept_epochs(history, metric)
    series = kept.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", metric))).alias("_s"))
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(0).alias("wait"),
        F.lit(start_lr).alias("rate"),
        F.array().cast("array<struct<epoch:int,new_lr:double>>").alias("events"),
    )

    def step(acc, x):
        improved = x[metric] < acc["best"] - threshold
        best = F.when(improved, x[metric]).otherwise(acc["best"])
        wait = F.when(improved, F.lit(0)).otherwise(acc["wait"] + 1)
        fire = (wait >= patience) & (acc["rate"] > min_lr)
        new_rate = F.greatest(acc["rate"] * factor, F.lit(min_lr))
        event = F.array(F.struct(x["epoch"].cast("int").alias("epoch"), new_rate.alias("new_lr")))
        return F.struct(
            best.alias("best"),
            F.when(fire, F.lit(0)).otherwise(wait).alias("wait"),
            F.when(fire, new_rate).otherwise(acc["rate"]).alias("rate"),
            F.when(fire, F.concat(acc["events"], event)).otherwise(acc["events"]).alias("events"),
        )

    folded = series.select("run_id", F.aggregate("_s", init, step)["events"].alias("_ev"))
    return folded.select("run_id", F.explode("_ev").alias("_e")).select(
        "run_id", F.col("_e.epoch").alias("epoch"), F.col("_e.new_lr").alias("new_lr")
    )


def learning_rates(history: DataFrame, start_lr: float = 1e-3, **plateau) -> DataFrame:
    """``(run_id, epoch, learning_rate)``: the rate that each epoch would have been trained with.

    The rate changes only after the epochs of ``plateau_events``, which takes the other
    settings. Epochs without a counted loss have a rate too.
    """
    events = plateau_events(history, start_lr=start_lr, **plateau)
    before = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    epochs = latest_history(history).select("run_id", "epoch").join(events, ["run_id", "epoch"], "left")
    rate = F.coalesce(F.last("new_lr", ignorenulls=True).over(before), F.lit(start_lr))
    return epochs.select("run_id", "epoch", rate.alias("learning_rate"))


def learning_curves(history: DataFrame, metrics=tuple(HISTORY_METRICS)) -> DataFrame:
    """Tidy ``(run_id, epoch, metric, value, final_value)`` rows of every counted metric value."""
    latest = latest_history(history)
    long = latest.unpivot(["run_id", "epoch"], list(metrics), "metric", "value").where(counted("value"))
    curve = Window.partitionBy("run_id", "metric")
    return long.withColumn("final_value", F.max_by("value", "epoch").over(curve))
