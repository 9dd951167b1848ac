"""All rows of two tables compared with each other, in blocks of bounded size.

Some searches leave nothing to look up: fingerprints of 64 bits of which 16 may differ, or the nearest of vectors that lie
about equally far from each other. There nearly every pair counts, so a comparison must cost next to nothing. Both tables
are cut into blocks of at most ``BLOCK`` rows, about, and each block is stored once, as one row. A task reads a pair of
blocks and compares them in NumPy, tile by tile. So neither memory nor disk grows with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.sources.store import work_root

BLOCK = 32_768  # rows of each side in one block, about
TILE = (16, 4096)  # fingerprints compared at a time; their distances stay in the processor's cache


def _packed(side: DataFrame, key: str, rows: int) -> tuple[DataFrame, int]:
    """A stored table with one row for each block of ``side``, alone in its partition, and the number of blocks."""
    n = max(1, -(-side.count() // rows))

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batches[0].schema) as out:
                out.write_table(pa.Table.from_batches(batches).combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

    dealt = side.repartitionById(n, F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))
    return dealt.mapInArrow(pack, "block binary").checkpoint(), n


def compare_in_blocks(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, rows: int = BLOCK) -> DataFrame:
    """What ``compare`` returns for each pair of a block of ``left`` and a block of ``right``, as one table.

    The keys deal the rows out to blocks, so they should differ from row to row. Empty blocks are not compared. A table
    given as both sides is stored once.
    """
    work_root(left.sparkSession)  # makes sure checkpoints have a folder
    a, n_left = _packed(left, left_key, rows)
    b, n_right = (a, n_left) if right is left and right_key == left_key else _packed(right, right_key, rows)

    def run(batches):
        for batch in batches:
            for x, y in zip(*batch.columns):
                yield from compare(*(pa.ipc.open_stream(block.as_buffer()).read_all() for block in (x, y))).to_batches()

    pairs = a.select(F.col("block").alias("_left")).hint("shuffle_replicate_nl").crossJoin(b.select(F.col("block").alias("_right")))
    # what a task finds for one block of the left in several of the right is reduced before it is shuffled
    tasks = max(n_left, 3 * left.sparkSession.sparkContext.defaultParallelism)
    return pairs.mapInArrow(run, schema).coalesce(min(tasks, n_left * n_right))


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix with a row for each list."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def near_words(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and distances of all rows of two matrices of 64-bit words that differ in at most ``radius`` bits."""
    a, b = a.view(np.uint64), b.view(np.uint64)  # bits of negative numbers are counted otherwise
    found = [np.empty((3, 0), np.int64)]
    # the most varied word leaves the fewest pairs for the others
    first, *others = sorted(range(b.shape[1]), key=lambda w: -len(np.unique(b[:, w])))
    for j in range(0, len(b), TILE[1]):
        right = b[j:j + TILE[1]]
        for i in range(0, len(a), TILE[0]):
            apart = np.bitwise_count(a[i:i + TILE[0], first, None] ^ right[:, first])
            hits = np.flatnonzero(apart <= radius)
            if not len(hits):
                continue
            distance = apart.ravel()[hits].astype(np.int64)
            x, y = np.divmod(hits, len(right))
            for w in others:
                distance += np.bitwise_count(a[x + i, w] ^ right[y, w])
                near = distance <= radius
                x, y, distance = x[near], y[near], distance[near]
            found.append(np.stack([x + i, y + j, distance]))
    return tuple(np.concatenate(found, axis=1))


def nearest_words(a: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and distances of the ``k`` rows of ``b`` nearest to each row of ``a``; of equally near ones, the first."""
    a, b = a.view(np.uint64), b.view(np.uint64)  # bits of negative numbers are counted otherwise
    found = [np.empty((3, 0), np.int64)]
    step = 4  # rows of a at a time
    for i in range(0, len(a) if len(b) else 0, step):
        apart = np.bitwise_count(a[i:i + step, 0, None] ^ b[:, 0])
        for w in range(1, b.shape[1]):
            apart = np.add(apart, np.bitwise_count(a[i:i + step, w, None] ^ b[:, w]), dtype=np.uint16)
        some = apart[:, :1024]  # the k-th distance among some rows bounds the k-th among all
        bound = np.partition(some, k - 1, axis=1)[:, k - 1:k] if some.shape[1] >= k else some.max()
        x, y = np.divmod(np.flatnonzero(apart <= bound), len(b))
        distance = apart[x, y].astype(np.int64)
        order = np.lexsort((y, distance, x))
        place = np.arange(len(order)) - np.searchsorted(x, x)  # x ascends already, so it is the same in this order
        order = order[place < k]
        found.append(np.stack([x[order] + i, y[order], distance[order]]))
    return tuple(np.concatenate(found, axis=1))


class Screen:
    """Vectors to compare others with: single precision tells which may be near enough, and only those are measured."""

    ROWS, COLUMNS = 256, 4096  # vectors compared at a time
    SLACK = 2e-5  # share of the squared lengths that covers all rounding in single precision

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(1)
        self.kind = np.float32 if squares.max(initial=0) < 1e30 else np.float64
        self.table = np.column_stack([-2 * self.vectors, squares * (1 - self.SLACK)]).astype(self.kind).T.copy()

    def measured(self, others: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return ((others[x] - self.vectors[y]) ** 2).sum(1)

    def within(self, others: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of ``others``, row here, squared distance) of all pairs within the bound of their row of ``others``, by row."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        squares = (others ** 2).sum(1)
        kind = self.kind if squares.max(initial=0) < 1e30 else np.float64
        left = np.column_stack([others, np.ones(len(others))]).astype(kind)
        most = np.nextafter((bound - squares * (1 - self.SLACK)).astype(kind), kind(np.inf))[:, None]
        for j in range(0, len(self.vectors), self.COLUMNS):
            part = self.table[:, j:j + self.COLUMNS]
            x, y = np.divmod(np.flatnonzero(left @ part <= most), part.shape[1])
            distance = self.measured(others, x, y + j)
            near = distance <= bound[x]
            found.append((x[near], y[near] + j, distance[near]))
        x, y, distance = map(np.concatenate, zip(*found))
        order = np.lexsort((y, distance, x))
        return x[order], y[order], distance[order]

    def nearest(self, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of ``others``, row here, squared distance) of the ``k`` nearest rows here; of equally near ones, the first."""
        some = self.table[:, :self.COLUMNS]
        bound = np.full(len(others), np.inf)
        if some.shape[1] > k:  # the k-th distance among some rows bounds the k-th among all
            picked = np.argpartition(np.column_stack([others, np.ones(len(others))]).astype(self.kind) @ some, k - 1, axis=1)[:, :k]
            bound = self.measured(others, np.repeat(np.arange(len(others)), k), picked.ravel()).reshape(-1, k).max(1)
        x, y, distance = self.within(others, bound)
        first = np.arange(len(x)) - np.searchsorted(x, x) < k
        return x[first], y[first], distance[first]


def in_slices(others: np.ndarray, search: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``search`` finds for all rows of ``others``, asked for a few at a time."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for i in range(0, len(others), Screen.ROWS):
        x, y, distance = search(others[i:i + Screen.ROWS])
        found.append((x + i, y, distance))
    return tuple(map(np.concatenate, zip(*found)))
