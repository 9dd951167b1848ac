"""Removal of passages that an earlier document has, by a suffix tree that is partitioned by prefix.

Every word position begins a suffix; a node of the suffix tree is a run of words that several suffixes begin
with, and a repeated passage is a node at least ``window`` words deep. The tree is descended by levels, and
only into prefixes that several documents share:

1. Of the short runs of words inside each window, the one with the smallest fingerprint stands for it, so
   equal windows get equal keys, and neighbouring windows nearly always share one: they make a stretch.
   Equal stretches are one branch, and only its smallest document has to be followed further, since every
   window of the others is found there. A branch that alone has its key ends.
2. The remaining suffixes are split by their whole first ``window`` words. These are the deep nodes. All that is
   asked of a node is its smallest document id, which Spark aggregates before and after the shuffle. So no
   subtree has to fit in a task's memory, even for a passage that a third of all documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.llm import text as tx
from mirrorscan.sources.store import work_root

ANCHOR = 8
NO_ID = -(1 << 63)


def _keys(w: tx.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin, and each one's key: the smallest fingerprint of its runs of ``ANCHOR`` words."""
    n, anchor = len(w.codes), min(ANCHOR, window)
    at = np.arange(n)
    low = np.full(n, np.iinfo(np.uint64).max)
    inside, codes = tx.windows(w, anchor)
    low[inside] = codes
    width, span = 1, window - anchor + 1
    while width < span:
        step = min(width, span - width)
        low[:n - step] = np.minimum(low[:n - step], low[step:])
        width += step
    at = at[at + window <= w.first[w.text + 1]]
    return at, low[at].view(np.int64)


def _stretches(w: tx.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: first position, number of windows, key, and a code of their words."""
    at, keys = _keys(w, window)
    new = np.flatnonzero((np.diff(keys, prepend=0) != 0) | (np.diff(w.text[at], prepend=-1) != 0))
    counts = np.diff(new, append=len(at))
    starts = at[new]
    return starts, counts, keys[new], tx.span_codes(w.codes, starts, starts + counts + window - 1, tx.WINDOW_BASE).view(np.int64)


def _branches(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for s in tx.slices(batch.column(1)):
                w = tx.words(s)
                starts, counts, keys, codes = _stretches(w, window)
                of = w.text[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[s.first + of]), pa.array(keys), pa.array(codes),
                     pa.array((starts - w.first[of]).astype(np.int32)), pa.array(counts.astype(np.int32))],
                    ["id", "key", "stretch", "start", "n"])
    return emit


def _suffixes(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of each document's listed stretches."""
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            wanted = lists.flatten().to_numpy()
            cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            for s in tx.slices(batch.column(1)):
                w = tx.words(s)
                starts, counts, _, codes = _stretches(w, window)
                bounds = np.searchsorted(starts, w.first)
                keep = np.zeros(len(starts), bool)
                for d, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), s.first):
                    keep[lo:hi] = np.isin(codes[lo:hi], wanted[cuts[d]:cuts[d + 1]])
                at = np.flatnonzero(tx.covered(starts[keep], counts[keep], len(w.codes)))
                node = tx.span_codes(w.codes, at, at + window, tx.WINDOW_BASE).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(ids[s.first + w.text[at]]),
                     pa.array((at - w.first[w.text[at]]).astype(np.int32))], ["node", "id", "start"])
    return emit


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts without nulls in the id, so that every join on it can share one shuffle of the texts."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """(id, start, n): ``n`` neighbouring runs of ``window`` words that also start in documents with smaller ids.

    ``start`` is the first run's first word, counted from 0. Rows without an id or a text have none; rows that
    repeat an id count as one document.
    """
    work_root(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    branches = texts.filter(F.col("id") != NO_ID).mapInArrow(
        _branches(window), "id long, key long, stretch long, start int, n int")
    firsts = branches.groupBy("key", "stretch").agg(F.min("id").alias("first"), F.max("id").alias("last")).checkpoint()
    later = (branches.join(firsts.filter("first < last"), ["key", "stretch"]).filter("id > first")
             .select("id", "start", "n"))

    split = (firsts.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high"))
             .filter("low < high").select("key"))
    followed = (firsts.join(split, "key").groupBy(F.col("first").alias("id"))
                .agg(F.collect_set("stretch").alias("stretches")))
    suffixes = (texts.join(followed, "id").select("id", "text", "stretches")
                .mapInArrow(_suffixes(window), "node long, id long, start int"))
    nodes = (suffixes.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .filter("first < last").select("node", "first"))
    within = suffixes.join(nodes, "node").filter("id > first").select("id", "start", F.lit(1).alias("n"))
    return later.union(within)


def _cut(window: int):
    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for s in tx.slices(texts):
            w = tx.words(s)
            data = s.data.tobytes()
            for d, (lo, hi) in enumerate(zip(w.first[:-1], w.first[1:], strict=True)):
                gone = np.zeros(hi - lo, bool)
                if (found := runs[s.first + d].values) is not None:
                    start, n = (found.field(k).to_numpy() for k in (0, 1))
                    gone = tx.covered(start, n + window - 1, hi - lo)
                left = np.flatnonzero(~gone) + lo
                kept.append(b" ".join([data[i:j] for i, j in zip(w.starts[left].tolist(), w.ends[left].tolist(), strict=True)]))
                counts.append(hi - lo)
                removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept_text"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it lies in a run of ``window`` words that also starts in a document with a smaller id;
    runs are judged on the given texts. Kept words are joined by single spaces. Null texts have no words.
    """
    found = (repeated_windows(docs, id_col, text_col, window).groupBy("id")
             .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    return (_texts(docs, id_col, text_col).join(found, "id", "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_col), _cut(window)("text", "runs").alias("_cut"))
            .select(id_col, "_cut.*"))
