"""Exact search for the largest inner products, by cover trees over queries and data.

A cover tree groups points around centres; a node's covering radius bounds the distance of its points from its
centre. For a node of queries and one of data, centres and radii bound every inner product between them. Both
trees are descended together, and a pair is left out once its bound is below the worst k-th score that any
query of the node has so far. Data and queries are dealt into blocks, every pair of blocks is searched in one
task, and the best of each task's results are the answer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK, QUERY_BLOCK, LEAF = 8192, 4096, 64


class Node(NamedTuple):
    centre: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """A node over the members; its children's centres cover them at about half its radius, or it is a leaf."""
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    centre = own.mean(0)
    away = np.sqrt(((own - centre) ** 2).sum(1))
    radius = float(away.max())
    children = []
    if len(members) > LEAF and radius > 0:
        # each new centre is the point farthest from the others, until all are within half the radius
        nearest, least = np.zeros(len(members), np.int64), np.full(len(members), np.inf)
        pick = int(away.argmax())
        for k in range(max(2, len(members) // LEAF)):
            distance = np.sqrt(((own - own[pick]) ** 2).sum(1))
            closer = distance < least
            nearest[closer], least[closer] = k, distance[closer]
            pick = int(least.argmax())
            if least[pick] <= radius / 2 or k == 15:
                break
        groups = [members[nearest == k] for k in range(nearest.max() + 1)]
        if len(groups) > 1:
            children = [cover_tree(points, g) for g in groups]
    return Node(centre, float(np.sqrt((centre ** 2).sum())), radius, members, children)


class _Search:
    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, q: Node, nodes: list[Node]) -> None:
        bounds = np.array([n.centre for n in nodes]) @ q.centre
        radii, norms = np.array([n.radius for n in nodes]), np.array([n.norm for n in nodes])
        bounds = bounds + radii * q.norm + q.radius * (norms + radii)
        bounds += 1e-9 * (1 + abs(bounds))  # rounding must not drop a tie
        order = np.argsort(-bounds)
        if q.children:
            worst = self.scores[q.members, -1].min()
            below = [c for i in order if bounds[i] >= worst for c in (nodes[i].children or [nodes[i]])]
            for child in q.children if below else []:
                self.visit(child, below)
            return
        for i in order:
            if bounds[i] < self.scores[q.members, -1].min():
                break
            if nodes[i].children:
                self.visit(q, nodes[i].children)
            else:
                self._score(q.members, nodes[i].members)

    def _score(self, q: np.ndarray, d: np.ndarray) -> None:
        new = self.queries[q] @ self.data[d].T
        new[self.query_ids[q][:, None] == self.data_ids[d]] = -np.inf
        scores = np.hstack([self.scores[q], new])
        ids = np.hstack([self.found[q], np.broadcast_to(self.data_ids[d], new.shape)])
        best = np.lexsort((ids, -scores))[:, :self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten().to_numpy(), np.float64).reshape(len(column), -1)


def largest_products(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query row the ``k`` other rows of largest inner product.

    ``vector_col`` holds whole numbers as doubles, so scores are exact; ties go to the smaller id. Null vectors,
    those with null or non-finite components, and rows without an id take no part. Vectors are compared
    with those of equal length. Repeated rows count once.
    """
    sound = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.coalesce(F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    rows = vectors.filter(sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.size(vector_col).alias("length")).distinct()
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    data_blocks, query_blocks = max(1, -(-n // DATA_BLOCK)), max(1, -(-asking // QUERY_BLOCK))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("length", "data_block", "query_block", F.lit(asks).alias("asks"), "id", "v"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, data = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        ids = queries["id"].to_numpy()
        if not len(queries) or not len(data) or not len(queries["v"][0]):
            return pa.table({"query_id": ids[:0], "id": ids[:0], "score": ids[:0]})
        run = _Search(_matrix(queries["v"]), ids, _matrix(data["v"]), data["id"].to_numpy(), k)
        run.visit(cover_tree(run.queries), [cover_tree(run.data)])
        there = np.isfinite(run.scores)
        return pa.table({"query_id": np.repeat(ids, there.sum(1)), "id": run.found[there],
                         "score": run.scores[there].astype(np.int64)})

    both = dealt(rows, "data_block", data_blocks, "query_block", query_blocks, False).unionByName(
        dealt(rows.filter("asks"), "query_block", query_blocks, "data_block", data_blocks, True))
    found = both.groupBy("length", "data_block", "query_block").applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
