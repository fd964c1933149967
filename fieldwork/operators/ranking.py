"""Exact global ranks and repeatable pseudo-random orders without a single-task window.

``Window.orderBy`` with no partition key pulls every row into one task. Here the
rows are range-partitioned on the order key instead, each partition is sorted,
partition sizes are summed into offsets (one row per partition, broadcast back)
and every row's rank is its partition offset plus its place in the partition.
The work is one range shuffle, whatever the data size.

The range-partitioned rows are written once to the shared checkpoint folder and
both the offsets and the ranks are read from those files. Computing them twice
could sample different range bounds (shuffle input order is not fixed), and a
lost executor must not change a row's rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldwork.operators.joins import sized_broadcast
from fieldwork.session import checkpointed

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """A repeatable pseudo-random sort key that depends only on the seed and the keys.

    ``md5('<seed>:<key>...')`` as hex text: the same in every engine, independent of
    partitioning and row order.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def global_rank(df: DataFrame, order: Sequence[str], out: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order of ``order``.

    ``order`` must be a total order (unique over the rows) for the rank to be
    repeatable. Ascending on every column, nulls first.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _PART_BITS))
    )
    # One row per partition: a bounded table, safe to broadcast.
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS))
        .drop("_mid", "_part", "_offset")
    )


def rank_within(df: DataFrame, group: str, order: Sequence[str], out: str = "rank_in_group") -> DataFrame:
    """0-based rank inside each ``group`` value, computed from one global rank.

    A plain ``Window.partitionBy(group)`` would put a whole class in one task; a
    global rank over ``(group, *order)`` minus the group's first position spreads
    every group over many tasks. The group-start table has one row per group; it
    is broadcast only when small (a few classes), else joined by key.
    """
    ranked = global_rank(df, [group, *order], out="_g")
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"))
    return (
        ranked.join(sized_broadcast(starts), group)
        .withColumn(out, F.col("_g") - F.col("_start"))
        .drop("_g", "_start")
    )
