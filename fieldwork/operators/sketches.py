"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each task counts its own items and keeps only its ``capacity`` largest counters,
each lowered by the next count below them (the Misra-Gries reduction). Summaries
are then summed per item across tasks. Every estimate is below the true count by
at most ``total / (capacity + 1)``, so with a capacity of 20,000 the error stays
under 0.00005 of all occurrences, and the memory per task and in the merge is
bounded by the capacity rather than by the number of distinct items.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def _summarise(column: str, capacity: int):
    def summarise(batches):
        counts = None
        for pdf in batches:
            part = pdf[column].value_counts()
            counts = part if counts is None else counts.add(part, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        if counts is not None and len(counts):
            counts = _reduce(counts, capacity)
            yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.to_numpy().astype("int64")})

    return summarise


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    top = counts.nlargest(capacity + 1)
    floor = top.iloc[-1]
    kept = top.iloc[:capacity] - floor
    return kept[kept > 0]


def frequent_items(items: DataFrame, column: str, k: int, capacity: int | None = None) -> DataFrame:
    """``(item, est_count)``: the ``k`` items with the largest estimated counts."""
    capacity = capacity or max(k + 1, 20000)
    summaries = items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(column, capacity), "item string, count long"
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est_count"))
    return merged.orderBy(F.desc("est_count"), F.desc("item")).limit(k)
