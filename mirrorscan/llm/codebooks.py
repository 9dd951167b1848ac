"""Compress vectors to a few bytes: cut each into parts, and name for every part the nearest entry of a codebook.

The nearest entry is found by equal-average search. By the Cauchy-Schwarz inequality, the squared difference of two
parts' component sums, divided by their dimension, is at most their squared distance. So entries are kept in the
order of their sums and tried outward from a part's own sum; once that bound is greater than the best distance so
far, no further entry can be nearer. All arithmetic is on whole numbers, so results don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST_STEP = 1 << 20  # keeps every product within 64 bits


class Codebooks(NamedTuple):
    """``entries[part, index]`` in steps of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def is_sound(vector: str):
    """True for vectors whose components are all finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def _parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Whole steps of the vectors as [row, part, position]; missing components at the end are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    steps = np.zeros((len(vectors), parts * width), np.int64)
    steps[np.arange(parts * width) < lengths[:, None]] = np.clip(flat, -LARGEST_STEP, LARGEST_STEP)
    return steps.reshape(len(vectors), parts, width)


def nearest_entry(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest entry, ties to the smaller index, and the squared distance."""
    width = max(1, points.shape[1])
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], points.sum(1)
    after = np.searchsorted(sums, own)
    before = after - 1
    index, best = np.full(len(points), len(entries)), np.full(len(points), np.iinfo(np.int64).max // width)
    live = np.arange(len(points))
    far = np.iinfo(np.int32).max
    while len(live):
        down = np.where(before[live] >= 0, own[live] - sums[before[live]], far)
        up = np.where(after[live] < len(sums), sums[np.minimum(after[live], len(sums) - 1)] - own[live], far)
        gap, lower = np.minimum(down, up), down <= up
        on = (gap < far) & (gap * gap <= best[live] * width)
        live, lower = live[on], lower[on]
        entry = order[np.where(lower, before[live], after[live])]
        distance = ((points[live] - entries[entry]) ** 2).sum(1)
        better = (distance < best[live]) | ((distance == best[live]) & (entry < index[live]))
        index[live[better]], best[live[better]] = entry[better], distance[better]
        before[live[lower]] -= 1
        after[live[~lower]] += 1
    return index, best


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16, rounds: int = 6,
                  scale: int = 4096) -> Codebooks | None:
    """Codebooks after ``rounds`` of assigning all parts and moving each entry to their mean, rounded down.

    They start as the parts of the vectors with the smallest ids. Only sums per entry reach the driver: their number
    depends on the vectors' length, not on the table. Null vectors and those with null or non-finite components take
    no part; vectors are filled up with zeros to a multiple of ``parts`` and to the length of the longest. Components
    of more than 2**20 steps count as that, and a part has up to 1,000 components. None if no vector is left.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter(is_sound("v"))
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).toArrow()["v"].combine_chunks()
    book = _parts(first, parts, width, scale).transpose(1, 0, 2)

    def totals(entries: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
            for batch in batches:
                points = _parts(batch.column(0), parts, width, scale)
                for p in range(parts):
                    chosen = np.arange(entries.shape[1])[:, None] == nearest_entry(points[:, p], entries[p])[0]
                    count[p] += chosen.sum(1)
                    total[p] += (chosen.astype(np.float64) @ points[:, p]).astype(np.int64)
            cells = np.indices(total.shape).reshape(3, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (*cells, np.broadcast_to(count[:, :, None], total.shape).ravel(), total.ravel())],
                names=["part", "entry", "position", "n", "total"])
        return run

    for _ in range(rounds):
        sums = (rows.select("v").mapInArrow(totals(book), "part long, entry long, position long, n long, total long")
                .groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
                .filter("n > 0").toArrow())
        at = tuple(sums[c].to_numpy() for c in ("part", "entry", "position"))
        book = book.copy()
        book[at] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return Codebooks(book, scale)


def encode_vectors(vectors: DataFrame, vector_col: str, codebooks: Codebooks | None) -> DataFrame:
    """``vectors`` without those that take no part (see ``fit_codebooks``), with new columns ``code`` and ``error``.

    ``code`` has two hex digits per part, the index of its entry; ``error`` is the squared distance in steps.
    Vectors longer than the codebooks are compared by their first components.
    """
    book, scale = codebooks or (np.zeros((1, 1, 1), np.int64), 1)
    parts, _, width = book.shape

    @F.arrow_udf("code string, error long")
    def encode(column: pa.Array) -> pa.Array:
        points = _parts(column, parts, width, scale)
        found = [nearest_entry(points[:, p], book[p]) for p in range(parts)]
        codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(error for _, error in found), pa.int64())],
            names=["code", "error"])

    kept = vectors.filter(is_sound(vector_col))
    code = encode(F.slice(vector_col, 1, parts * width))
    others = [c for c in kept.columns if c not in ("code", "error")]
    return kept.select(*others, code.alias("_coded")).select(*others, "_coded.code", "_coded.error")
