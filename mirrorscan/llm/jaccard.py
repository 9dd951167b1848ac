"""Similarity join of texts on their word shingles, with Bayesian pruning of candidates.

1. Texts that are equal are one class from the start, however many copies there are.
2. Bands of MinHash values find texts that may be alike. Members of a band's bucket are tied to the
   bucket's smallest id, so a bucket of any size gives as many rows as it has members, and connected
   components of these ties give families. A pair of the wanted similarity is in one family with a
   probability above 0.9999.
3. Each family's texts meet in a task, or, in blocks, in one task for each pair of blocks. There pairs that share a
   band are compared a few MinHash values at a time, and dropped once the posterior probability that they reach
   the threshold falls below a tolerance. The rest are verified on the exact sets of shingles. Pairs never
   leave the task: it returns each text's number of links and the group that these links join it to.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.llm import text as tx
from mirrorscan.operators.graph import connected_components
from mirrorscan.sources.store import work_root

BANDS, BAND_ROWS = 30, 6
CHECKED_HASHES, STEP = 128, 16
BLOCK = 1024


@lru_cache(maxsize=4)
def _seeds(stream: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(stream)
    return rng.integers(0, 1 << 63, n, np.uint64), rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(codes: np.ndarray, starts: np.ndarray, stream: int, n: int) -> np.ndarray:
    """``n`` MinHash values of each set, where set k is ``codes[starts[k]:starts[k + 1]]`` and none is empty."""
    out = np.empty((len(starts), n), np.uint32)
    if len(starts):
        for k, (flip, factor) in enumerate(zip(*_seeds(stream, n), strict=True)):
            out[:, k] = np.minimum.reduceat((codes ^ flip) * factor, starts) >> np.uint64(32)
    return out


def _band_codes(size: int):
    @F.arrow_udf("array<long>")
    def bands(texts: pa.Array) -> pa.Array:
        """A code for each band of each text; none for a text without a word."""
        counts, values = [], []
        for s in tx.slices(texts):
            of, codes = tx.shingles(tx.words(s), size)
            filled, starts = np.unique(of, return_index=True)
            sig = signatures(codes, starts, 1, BANDS * BAND_ROWS).astype(np.uint64)
            power = np.array([pow(tx.WINDOW_BASE, i + 1, 1 << 64) for i in range(BAND_ROWS)], np.uint64)
            folded = (sig.reshape(len(filled), BANDS, BAND_ROWS) * power).sum(2, dtype=np.uint64)
            values.append(tx.mix(folded + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64).ravel())
            n = np.zeros(len(s.bounds) - 1, np.int64)
            n[filled] = BANDS
            counts.append(n)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts) if counts else [])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else [], pa.int64()))
    return bands


@lru_cache(maxsize=4)
def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step: the fewest equal MinHash values that leave a pair in the race.

    With a uniform prior on the similarity, the posterior probability of at least ``threshold`` after m equal
    values of n is the probability of at most m successes in n + 1 trials of that chance.
    """
    out = []
    for n in range(STEP, CHECKED_HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _linked_pairs(sets: list[np.ndarray], sig: np.ndarray, a: np.ndarray, b: np.ndarray,
                  threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (a, b) whose sets of shingles reach the threshold."""
    matches = np.zeros(len(a), np.int64)
    for k, least in enumerate(fewest_matches(threshold, tolerance)):
        part = sig[:, k * STEP:(k + 1) * STEP]
        matches += (part[a] == part[b]).sum(1)
        keep = matches >= least
        a, b, matches = a[keep], b[keep], matches[keep]
    if not len(a):
        return a, b
    sizes = np.array([len(x) for x in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(len(vocabulary), bool)
    linked = np.zeros(len(a), bool)
    cuts = np.flatnonzero(np.diff(a, prepend=-1))  # pairs come ordered by a
    for lo, hi in zip(cuts, [*cuts[1:], len(a)], strict=True):
        own = codes[bounds[a[lo]]:bounds[a[lo] + 1]]
        here[own] = True
        common = np.array([np.count_nonzero(here[codes[bounds[j]:bounds[j + 1]]]) for j in b[lo:hi]])
        here[own] = False
        linked[lo:hi] = common >= threshold * (len(own) + sizes[b[lo:hi]] - common) - 1e-9
    return a[linked], b[linked]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each of ``n`` nodes' smallest node that it is joined to by the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _meeting(bands: np.ndarray) -> np.ndarray:
    """Which texts share a band with which, given each text's band codes in a row."""
    share = np.zeros((len(bands), len(bands)), bool)
    for codes in bands.T:
        share |= codes[:, None] == codes
    return share


def _compare(size: int, threshold: float, tolerance: float):
    def links(table: pa.Table) -> pa.Table:
        """Links of the texts of one task; those of a family stand together and are compared with each other."""
        nodes = table["node"].to_numpy()
        order = np.lexsort((nodes, table["family"].to_numpy()))
        order = order[np.diff(nodes[order], prepend=-1) != 0]  # a repeated row counts in copies, not as a text
        table = table.take(order)
        ids, family = table["node"].to_numpy(), table["family"].to_numpy()
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        crossing = bool(len(table)) and table["other"][0].as_py() != table["own"][0].as_py()
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
        sets: list[np.ndarray] = []
        for chunk in table["text"].chunks:
            for s in tx.slices(chunk):
                of, codes = tx.shingles(tx.words(s), size)
                cuts = np.searchsorted(of, np.arange(len(s.bounds)))
                sets += [np.unique(codes[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        total = np.zeros(len(ids), np.int64)
        group = ids.copy()
        bounds = [*np.flatnonzero(np.diff(family, prepend=family[0] - 1)), len(ids)] if len(ids) else [0]
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            own = sets[lo:hi]
            sig = signatures(np.concatenate(own), np.cumsum([0, *(len(x) for x in own[:-1])]), 2, CHECKED_HASHES)
            a, b = np.nonzero(np.triu(_meeting(bands[lo:hi]), 1))
            if crossing:  # pairs within either block are another task's
                apart = block[lo + a] != block[lo + b]
                a, b = a[apart], b[apart]
            a, b = _linked_pairs(own, sig, a, b, threshold, tolerance)
            np.add.at(total, lo + a, copies[lo + b])
            np.add.at(total, lo + b, copies[lo + a])
            group[lo:hi] = ids[lo:hi][_groups(hi - lo, a, b)]
        return pa.table({"node": ids, "links": total, "joined": group})
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                  threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """Per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word windows is at least
    ``threshold``; a shorter text is one window. ``n_links`` counts the linked rows, and ``class_id`` is the
    smallest id among all rows that links join, directly or in steps. Equal texts, also of repeated rows, are
    linked. A text without a word, null included, has no link. Rows without an id are left out.
    """
    spark = docs.sparkSession
    work_root(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.filter(F.col("id").isNotNull()).select(
        "id", "text", F.xxhash64("text").alias("key1"), F.xxhash64(F.lit(1), F.col("text")).alias("key2"))
    marked = rows.select("id", "key1", "key2", _band_codes(size)("text").alias("bands")).checkpoint()
    classes = (marked.filter(F.size("bands") > 0).groupBy("key1", "key2")
               .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("node").alias("src"), F.max("node").alias("last"))
            .filter("src < last").select("band", "src"))
    # a text is tied to the first of its bands' hubs, and that hub to the others, which near copies share
    stars = (banded.join(hubs, "band").filter("node > src").groupBy("node")
             .agg(F.collect_set("src").alias("hubs")).withColumn("src", F.array_min("hubs")))
    ties = (stars.select("src", F.explode(F.array_union(F.array("node"), "hubs")).alias("dst"))
            .filter("src <> dst").distinct().checkpoint())
    family = connected_components(_ends(ties), ties).select(F.col("id").alias("node"), F.col("component").alias("family"))

    blocks = family.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    bundles = max(1, family.count() // BLOCK)  # small families share tasks of about a block
    members = (family.join(blocks, "family").join(classes, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", "family", "copies", "block", F.col("least").alias("id"), "key1", "key2", "bands",
                       F.least("block", "facing").alias("own"), F.greatest("block", "facing").alias("other"),
                       F.when(F.col("blocks") > 1, F.col("family"))
                       .otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(bundles))).alias("task")))
    compared = (members.join(rows, ["id", "key1", "key2"])
                .select("task", "own", "other", "node", "family", "copies", "block", "bands", "text")
                .groupBy("task", "own", "other")
                .applyInArrow(_compare(size, threshold, tolerance), "node long, links long, joined long").checkpoint())
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    joined = compared.filter("node <> joined").select(F.col("node").alias("src"), F.col("joined").alias("dst"))
    group = connected_components(_ends(joined), joined).withColumnRenamed("id", "node")

    grouped = (classes.select("node", "key1", "key2", "copies", "least").join(links, "node", "left")
               .join(group, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = grouped.groupBy("component").agg(F.min("least").alias("class_id"))
    found = grouped.join(names, "component").select(
        "key1", "key2", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (marked.select("id", "key1", "key2").join(found, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select("dst"))
