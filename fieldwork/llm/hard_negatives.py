"""Hard negatives for contrastive training, searched with packed R-trees.

An anchor's positives are the rows of its label that score highest with it. Its hard
negatives are rows of other labels that score almost as high as a positive, but not higher.
Both are searches for the best inner products within a range of scores. The box around the
vectors of a tree node bounds each coordinate, hence the scores of all vectors inside.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldwork.llm.saved import saved

# Queries and rows that one task searches at most, about.
QUERY_BLOCK, DATA_BLOCK = 4096, 16_384
# Vectors of a leaf, and nodes under one node.
LEAF, FAN_OUT = 256, 8
# Doubles hold every integer up to here.
EXACT = 2.0**53


@dataclass
class Box:
    """A node of the tree: the least and greatest value of each coordinate below it, and what is below."""

    low: np.ndarray
    high: np.ndarray
    children: list["Box"]
    rows: np.ndarray | None = None


def packed_tree(vectors: np.ndarray, leaf: int = LEAF, fan_out: int = FAN_OUT) -> Box:
    """An R-tree packed by sorting and tiling.

    The rows are sorted by the coordinate of the largest spread and cut into two slabs of
    full leaves, each slab again by its own widest coordinate, until every tile is a leaf.
    Neighbouring tiles then share a node, level by level.
    """
    tiles, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf:
            tiles.append(rows)
            continue
        widest = int(np.argmax(vectors[rows].std(axis=0)))
        rows = rows[np.argsort(vectors[rows, widest], kind="stable")]
        middle = -(-len(rows) // leaf) // 2 * leaf
        waiting += [rows[middle:], rows[:middle]]
    nodes = [Box(vectors[rows].min(axis=0), vectors[rows].max(axis=0), [], rows) for rows in tiles]
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        nodes = [Box(np.min([n.low for n in g], axis=0), np.max([n.high for n in g], axis=0), g) for g in groups]
    return nodes[0]


def best_in_range(queries: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, usable, k: int, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, int]:
    """For each query the ``k`` rows with the highest inner products between ``low`` and ``high``.

    Returns scores (-inf where there are fewer), ids, and the number of scores computed.
    Ties go to the smaller id. A query's own id is left out, and so is every pair for which
    ``usable(queries, rows)``, a table of truth values, is false.

    The queries share one queue of boxes, the most promising first. A box is opened only for
    queries whose range meets its interval of scores, and not if all its scores are below
    the query's k-th best.

    Vectors of 64-bit integers have exact scores as long as these fit 64 bits too. They take
    longer than doubles, which are exact up to 2^53.
    """
    number = np.longdouble if np.issubdtype(queries.dtype, np.integer) else np.float64
    low, high = low.astype(number), high.astype(number)
    best, found, compared = np.full((len(queries), k), -np.inf, number), np.full((len(queries), k), np.iinfo(np.int64).max), 0
    positive, negative = np.maximum(queries, 0).astype(number), np.minimum(queries, 0).astype(number)
    rounding = np.finfo(number).eps * 2 * queries.shape[1]

    def interval(box: Box, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        up, down = positive[asking], negative[asking]
        slack = (up - down) @ np.maximum(np.abs(box.low), np.abs(box.high)) * rounding
        return up @ box.low + down @ box.high - slack, up @ box.high + down @ box.low + slack

    def push(box: Box, asking: np.ndarray) -> None:
        least, most = interval(box, asking)
        open_to = (most >= low[asking]) & (least <= high[asking]) & (most >= best[asking, -1])
        if open_to.any():
            asking, most = asking[open_to], most[open_to]
            heapq.heappush(queue, (-float(most.max()), len(pushed), box, asking, most))
            pushed.append(None)

    queue: list = []
    pushed: list = []
    if len(vectors):
        push(packed_tree(vectors, leaf), np.arange(len(queries)))
    while queue:
        _, _, box, asking, most = heapq.heappop(queue)
        asking = asking[most >= best[asking, -1]]
        if box.rows is None:
            for child in box.children:
                push(child, asking)
            continue
        scores = (queries[asking] @ vectors[box.rows].T).astype(number, copy=False)
        compared += scores.size
        fits = (scores >= low[asking, None]) & (scores <= high[asking, None]) & (scores >= best[asking, -1:])
        fits &= (ids[box.rows][None, :] != own[asking, None]) & usable(asking, box.rows)
        some = fits.any(axis=1)
        asking, scores = asking[some], np.where(fits[some], scores[some], -np.inf)
        scores = np.hstack([best[asking], scores])
        names = np.hstack([found[asking], np.broadcast_to(ids[box.rows], (len(asking), len(box.rows)))])
        order = np.lexsort((names, -scores), axis=-1)[:, :k]
        best[asking], found[asking] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(names, order, axis=1)
    return best, found, compared


def _searched(queries: DataFrame, rows: DataFrame, same_label: bool, k: int, data_block: int, query_block: int) -> DataFrame:
    """(query, rank, id, score): the best rows of the same label, or of other labels, for each query.

    ``queries`` has query, own, own_label, own_vector, low and high, ``rows`` has id, label and vector.
    Both are dealt into blocks of bounded size, and each pair of blocks is searched by one task.
    """
    data_blocks = max(1, -(-rows.count() // data_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Rows of other labels are never asked for when positives are searched.
    part = lambda label: (F.col(label) if same_label else F.lit(0)).alias("part")
    dealt_queries = queries.select("*", part("own_label"), F.pmod(F.xxhash64("query"), F.lit(query_blocks)).alias("queries"), every(data_blocks).alias("rows"))
    dealt_rows = rows.select("*", part("label"), F.pmod(F.xxhash64("id"), F.lit(data_blocks)).alias("rows"), every(query_blocks).alias("queries"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(given):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        own_labels, labels = asked["own_label"].to_numpy(), given["label"].to_numpy()
        usable = lambda q, r: (own_labels[q][:, None] == labels[r][None, :]) == same_label
        vectors = [np.stack(side.to_numpy()) for side in (asked["own_vector"], given["vector"])]
        longest = [np.abs(side.astype(np.float64)).max(axis=0) for side in vectors]
        if longest[0] @ longest[1] < EXACT:
            vectors = [side.astype(np.float64) for side in vectors]
        ends = [asked[end].to_numpy() for end in ("low", "high")]
        best, found, _ = best_in_range(vectors[0], *ends, asked["own"].to_numpy(), given["id"].to_numpy(), vectors[1], usable, k)
        at, place = np.nonzero(best > -np.inf)
        return pd.DataFrame({"query": asked["query"].to_numpy()[at], "id": found[at, place], "score": best[at, place].astype(np.int64)})

    keys = ["part", "queries", "rows"]
    pairs = dealt_queries.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInPandas(search, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
    data_block: int = DATA_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``is_anchor``, a condition in SQL, holds. An anchor's
    positives are the ``positives`` other rows of its label with the highest inner products.
    For each, the result has the best rows of other labels whose score is between
    ``least_percent`` and ``most_percent`` hundredths of the positive's, up to ``negatives``.
    Ties go to the smaller id. With fewer rows all are returned, and a positive without
    negatives has no row.

    ``vector`` holds integers whose inner products fit 64 bits; scores are exact.
    Rows with a null id, label or vector, a null inside the vector or another length than
    most vectors have take no part. Rows equal in id, label and vector count once; other
    columns are ignored. Anchors and their positives are told apart by 64-bit hashes.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = saved(rows.where(F.size("vector") == (length.length if length else 0)).distinct(), "hard_negatives")
    data = rows.drop("asks")

    # An id that stands for several rows asks once for each of them.
    anchors = rows.where("asks").withColumn("anchor", F.xxhash64("id", "label", "vector"))
    least, most = F.lit(-(2**63)).cast("long"), F.lit(2**63 - 1).cast("long")
    asked = anchors.select(F.col("anchor").alias("query"), F.col("id").alias("own"), F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), least.alias("low"), most.alias("high"))
    near = _searched(asked, data, True, positives, data_block, query_block)
    near = near.select(F.col("query").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    near = saved(near, "hard_negatives")

    pairs = near.join(anchors, "anchor").withColumn("query", F.xxhash64("anchor", "place"))
    # A score times a percentage may exceed 64 bits.
    score = F.col("positive_score").cast("decimal(20,0)")
    low, high = F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100)
    asked = pairs.where(low <= high).select("query", F.col("id").alias("own"), F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    found = _searched(asked, data, False, negatives, data_block, query_block)
    named = found.select("query", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(pairs, "query")
    return named.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
