"""Exact search for the vectors with the largest inner products, by cover trees over queries and data."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

# Queries and candidates that one task searches at most, about; with 1,000 dimensions
# that is some hundred megabytes.
QUERY_BLOCK, DATA_BLOCK = 4096, 8192
# Points that are compared as a whole, and the fewest that are worth a ball of their own:
# of candidates, and of queries, which are far fewer.
_DATA_LEAF, _QUERY_LEAF = (256, 32), (32, 4)
# So many balls in a row may cover fewer points before a node is not divided further.
_MISSES = 8
_SHRINK = 1.3


class Node(NamedTuple):
    """A centre, the distance within which all points of the node lie, its points and its children."""

    centre: np.ndarray
    length: float
    radius: float
    points: np.ndarray
    children: list["Node"]


def cover_tree(vectors: np.ndarray, leaf: tuple[int, int] = _DATA_LEAF, points: np.ndarray | None = None, centre: int = 0) -> Node:
    """A cover tree: the children of a node cover its points with balls that are smaller by a constant.

    The first child has the node's own centre, and every further centre is one that no
    child before it covers. Points whose ball would hold few others share one leaf, since
    a ball costs as much to look at as many points. Few points, or equal ones, are not divided.
    """
    points = np.arange(len(vectors)) if points is None else points
    middle = vectors[centre]
    away = np.sqrt(((vectors[points] - middle) ** 2).sum(axis=1))
    radius = float(away.max())
    length = float(np.sqrt((middle**2).sum()))
    children, apart, misses = [], [], 0
    if len(points) > leaf[0] and radius > 0:
        rest, next_centre = points, centre
        while len(rest) and misses < _MISSES:
            near = np.sqrt(((vectors[rest] - vectors[next_centre]) ** 2).sum(axis=1)) <= radius / _SHRINK
            if near.sum() < leaf[1]:
                apart.append(rest[near])
                misses += 1
            else:
                children.append(cover_tree(vectors, leaf, rest[near], next_centre))
                misses = 0
            rest = rest[~near]
            next_centre = int(rest[0]) if len(rest) else 0
        left = np.concatenate([*apart, rest])
        if children and len(left):
            children.append(Node(middle, length, float(np.sqrt(((vectors[left] - middle) ** 2).sum(axis=1)).max()), left, []))
    return Node(middle, length, radius, points, children)


def _most(queries: Node, data: Node) -> float:
    """No query and candidate of the two nodes have a larger inner product."""
    return float(queries.centre @ data.centre) + queries.length * data.radius + data.length * queries.radius + queries.radius * data.radius


class DualSearch:
    """The ``k`` best candidates of each query of a block, ties going to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.data = query_ids, queries, ids, data
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0
        if len(queries) and len(data):
            self._search(cover_tree(queries, _QUERY_LEAF), [cover_tree(data)])

    def _search(self, group: Node, nodes: list[Node]) -> None:
        """Search for the queries of ``group`` in ``nodes``, which hold all candidates still in question."""
        if group.children:
            # Large nodes are divided before the queries are, so that children start with closer bounds.
            open_nodes = [c for n in nodes for c in (n.children if n.radius > group.radius else ()) or (n,)]
            for child in group.children:
                worst = self.best[child.points, -1].min()
                self._search(child, [n for n in open_nodes if _most(child, n) >= worst])
            return
        waiting = [(-_most(group, n), i, n) for i, n in enumerate(nodes)]
        heapq.heapify(waiting)
        count = len(waiting)
        while waiting:
            bound, _, node = heapq.heappop(waiting)
            if -bound < self.best[group.points, -1].min():
                return
            if not node.children:
                self._compare(group.points, node.points)
            for child in node.children:
                heapq.heappush(waiting, (-_most(group, child), count, child))
                count += 1

    def _compare(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[points].T
        self.compared += scores.size
        ids = np.broadcast_to(self.ids[points], scores.shape)
        scores = np.where(ids == self.query_ids[queries][:, None], -np.inf, scores)
        better = (scores >= self.best[queries, -1:]).any(axis=1)
        queries, scores, ids = queries[better], scores[better], ids[better]
        scores, ids = np.hstack([self.best[queries], scores]), np.hstack([self.found[queries], ids])
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.best.shape[1]]
        self.best[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(ids, order, axis=1)

    def rows(self) -> pd.DataFrame:
        at, rank = np.nonzero(self.best > -np.inf)
        return pd.DataFrame({"query_id": self.query_ids[at], "vec_id": self.found[at, rank], "score": self.best[at, rank].astype(np.int64)})


def _first_of_equal(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` smallest ids of each distinct vector; the others cannot be among the best."""
    _, which = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.reshape(-1)))
    group = which.reshape(-1)[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < most]


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, vec_id: str = "vec_id", vector: str = "vector", query_block: int = QUERY_BLOCK, data_block: int = DATA_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the largest inner products for each query.

    ``vector`` holds integers whose inner products stay below 2^53, which keeps scores exact.
    ``is_query`` is a condition in SQL. Every row is a candidate for all queries but those of
    its own id, and rows equal in id and vector count once. Ties go to the smaller id. With
    fewer candidates, all are returned. Rows with a null id or vector, or a null in the
    vector, take no part. Vectors must have one length.

    Queries and candidates are dealt into blocks of bounded size; every pair of blocks is
    searched by one task, and the best of all blocks are ranked.
    """
    clean = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    clean = clean.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).distinct()
    n, asking = clean.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = max(1, -(-n // data_block)), max(1, -(-asking // query_block))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own)
        return rows.select("id", "vector", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    queries = dealt(clean.where("asks"), "query_block", query_blocks, "data_block", data_blocks).withColumn("asks", F.lit(True))
    data = dealt(clean, "data_block", data_blocks, "query_block", query_blocks).withColumn("asks", F.lit(False))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        ids = rows["id"].to_numpy(np.int64)
        matrix = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        kept = _first_of_equal(ids[~asks], matrix[~asks], k + 1)
        return DualSearch(ids[asks], matrix[asks], ids[~asks][kept], matrix[~asks][kept], k).rows()

    found = queries.unionByName(data).groupBy("query_block", "data_block").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
