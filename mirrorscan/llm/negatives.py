"""Mine hard negatives: vectors of another label that score close to an anchor's positives, but not too close.

Scores are inner products, found by a vertical scan (BOND, branch and bound on decomposed data). A block of vectors is
held by columns. For an anchor, the columns are read in descending order of the anchor's component sizes, so the ones
that matter most come first. After each few columns, the smallest and largest values of the unread ones bound what
each vector can still gain; vectors that can't reach any wanted window of scores any more leave the candidate
bitmap, until the exact scores of the rest decide. The first scan finds each anchor's positives, the second the
negatives within the windows that the positives' scores set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK, ANCHOR_BLOCK, COLUMNS_AT_ONCE = 16384, 2048, 8


class Block:
    """Vectors by column, with the range of each column."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)
        self.ids, self.labels = ids, labels

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (lowest, highest) score: the ``k`` best candidates within it and their scores, ties by smaller id."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # what the columns from each position on can add at least and at most
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(0), ends.max(0)))
        at, scores = np.flatnonzero(candidates), np.zeros(int(candidates.sum()))
        for start in range(0, len(order), COLUMNS_AT_ONCE):
            some = order[start:start + COLUMNS_AT_ONCE]
            scores = scores + anchor[some] @ self.columns[some[:, None], at]
            done = min(start + COLUMNS_AT_ONCE, len(order))
            possible = np.zeros(len(at), bool)
            for low, high in windows:
                reaches = (scores + most[done] >= low) & (scores + least[done] <= high)
                certain = scores[(scores + least[done] >= low) & (scores + most[done] <= high)]
                if len(certain) >= k:  # k vectors lie within the window and have at least this score
                    reaches &= scores + most[done] >= np.partition(certain, -k)[-k] + least[done]
                possible |= reaches
            at, scores = at[possible], scores[possible]
            if not len(at):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[np.lexsort((self.ids[at[inside]], -scores[inside]))[:k]]
            found.append((self.ids[at[best]], scores[best].astype(np.int64)))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def _search(rows: DataFrame, anchors: DataFrame, data_blocks: int, anchor_blocks: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): the best ``k`` in every window of every anchor.

    ``anchors`` has (id, label, v, length, wanted), where ``wanted`` lists (id, score, low, high) of each window.
    """
    wanted = anchors.schema["wanted"].dataType
    pairs = F.sequence(F.lit(0), F.lit(anchor_blocks - 1)), F.sequence(F.lit(0), F.lit(data_blocks - 1))
    columns = ["length", "data_block", "anchor_block", "id", "label", "v"]
    data = (rows.withColumn("data_block", F.pmod(F.xxhash64("id"), F.lit(data_blocks)).cast("int"))
            .withColumn("anchor_block", F.explode(pairs[0])).select(*columns, F.lit(None).cast(wanted).alias("wanted")))
    asking = (anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
              .withColumn("data_block", F.explode(pairs[1])).select(*columns, "wanted"))
    result = "anchor_id long, positive_id long, positive_score long, id long, score long"
    names = [field.split()[0] for field in result.split(", ")]

    def search(table: pa.Table) -> pa.Table:
        asks = table["wanted"].is_valid()
        data, anchors = table.filter(pa.compute.invert(asks)), table.filter(asks)
        out = [np.zeros((5, 0), np.int64)]
        if len(data) and len(anchors) and len(data["v"][0]):
            block = Block(_matrix(data["v"]), data["id"].to_numpy(), data["label"].to_numpy())
            vectors, ids, labels = _matrix(anchors["v"]), anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for vector, own, label, windows in zip(vectors, ids, labels, anchors["wanted"].to_pylist(), strict=True):
                candidates = ((block.labels == label) == same_label) & (block.ids != own)
                bounds = np.array([[w["low"], w["high"]] for w in windows])
                for w, (found, scores) in zip(windows, block.scan(vector, candidates, bounds, k), strict=True):
                    same = [np.full(len(found), x, np.int64) for x in (own, w["id"], w["score"])]
                    out.append(np.stack([*same, found, scores]))
        return pa.table(dict(zip(names, np.concatenate(out, 1), strict=True)))

    return data.unionByName(asking).groupBy("length", "data_block", "anchor_block").applyInArrow(search, result)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5,
                   negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), for each anchor and positive.

    An anchor's positives are the ``positives`` other rows of its label with the largest inner products. Its negatives for
    a positive are the first ``negatives`` rows of other labels that score within ``percent`` of the positive's score,
    largest first. Ties go to the smaller id. Anchors without a positive, and positives without a negative, have no rows.

    ``vector_col`` holds whole numbers as doubles, so scores are exact. Rows with a null id or label, a null vector or one
    with null or non-finite components take no part. Vectors are compared with those of equal length; repeated rows count once.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.size(vector_col).alias("length"),
        F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).distinct())
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = max(1, -(-n // DATA_BLOCK)), max(1, -(-asking // ANCHOR_BLOCK))
    everywhere = F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"),
                          F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    anchors = rows.filter("asks").withColumn("wanted", F.array(everywhere))
    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _search(rows, anchors, *blocks, positives, True).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= positives)
    low, high = (F.col("score") * p / 100 for p in percent)
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        "id", "score", low.alias("low"), high.alias("high"))).alias("wanted"))
    found = _search(rows, rows.filter("asks").join(windows, "id"), *blocks, negatives, False)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
