"""Hamming-radius joins, scoring, ranking and verdicts.

The range join of long fingerprints relies on the pigeonhole principle of
multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012): cut the bits
into m bands; two fingerprints within distance r differ by at most floor(r/m)
bits in at least one band. Candidates are produced by an equi-join on
(band, band value) and then checked exactly, so the result equals a
brute-force comparison.

Three layouts:

* ``words``: when there are more 64-bit words than the radius (1,024-bit
  fingerprints at radius 10), at least ``n_words - r`` whole words are equal,
  so the join key is (word index, word). Each side looks up only its ``r + 1``
  rarest words: in one common order of all words, the first that two near
  fingerprints share is always among them. So words that many pictures have,
  such as the all-zero word of flat areas, hardly ever serve as a key.
* ``blocks``: otherwise all fingerprints are compared, in blocks of bounded
  size (``mirrorscan.operators.blocks``). One of 64 bits has 428 band values
  to look up at radius 10 and 4,608 at radius 16, which cost more to send,
  sort and join than a comparison with each of a million fingerprints.
* ``probe``, on request: each word is cut into four 16-bit bands and the query
  side probes every value within a few bits of its band (``band_limits``).
  With ``sparse_top=True`` the probe bands are taken from the highest non-zero
  word (and lower words while the bits above stay within the radius), which
  keeps the join selective for values whose bits sit in a narrow window, such
  as fingerprints rounded to 53 significant bits.

Rows with their bands take many times the space that Spark expects of them, so
these joins are always sort-merge joins: neither side is sent whole.

A pair can meet in several bands; it is kept only in the first band where it
meets, so no ``distinct`` shuffle is needed. Both sides should be distinct
fingerprints: expand to images afterwards with a join on the fingerprint, so
that popular copies do not multiply the candidate pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorscan.functions.bits import hamming, slice16
from mirrorscan.operators.blocks import BLOCK, compare_in_blocks, matrix, near_words

BAND_BITS = 16
FREQUENT, MOST_FREQUENT = 100, 16_000  # words in fewer fingerprints count as rare; words whose frequency is kept


def probe_masks(bits: int, radius: int) -> list[int]:
    """All ``bits``-bit masks with at most ``radius`` one bits."""
    out = [0]
    for k in range(1, min(radius, bits) + 1):
        for pos in combinations(range(bits), k):
            out.append(sum(1 << p for p in pos))
    return out


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def frequent_words(words: DataFrame, column: str, least: int = FREQUENT, most: int = MOST_FREQUENT) -> list[tuple[int, int, int]]:
    """(position, word, n) of the words found in the same place of many fingerprints, at most ``most`` of them.

    A word left out is in fewer than one of ``most / n_words`` fingerprints, or in fewer than ``least``.
    """
    counts = words.select(F.posexplode(column).alias("band", "val")).groupBy("band", "val").agg(F.count(F.lit(1)).alias("n"))
    return [tuple(r) for r in counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "band", "val").limit(most).collect()]


def rarest_words(words: np.ndarray, frequent: list[tuple[int, int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the positions of its ``k`` rarest words, rarest first, and the set of positions before each as bits."""
    counts = np.zeros(words.shape, np.int64)
    for band in range(words.shape[1]):
        known = np.array(sorted((w, n) for b, w, n in frequent if b == band), np.int64).reshape(-1, 2)
        if len(known):
            at = np.minimum(np.searchsorted(known[:, 0], words[:, band]), len(known) - 1)
            counts[:, band] = np.where(known[at, 0] == words[:, band], known[at, 1], 0)
    order = np.argsort(counts, axis=1, kind="stable")[:, :k]
    bits = np.int64(1) << order
    return order, np.cumsum(bits, axis=1) - bits


def _words_scheme(q: DataFrame, c: DataFrame, n_words: int, radius: int) -> DataFrame:
    frequent = q.sparkSession.sparkContext.broadcast(frequent_words(c, "cw"))
    places = "array<struct<band: int, before: bigint>>"

    def pick(column: pa.Array) -> pa.Array:
        order, before = rarest_words(column.flatten().to_numpy().reshape(-1, n_words), frequent.value, radius + 1)
        entries = pa.StructArray.from_arrays([pa.array(order.ravel(), pa.int32()), pa.array(before.ravel(), pa.int64())], ["band", "before"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * order.shape[1], pa.int32()), entries)

    rarest = F.arrow_udf(pick, places)

    def looked_up(side: DataFrame, words: str) -> DataFrame:
        """Each distinct fingerprint with its rarest words, without its key; equal for both sides if they are one table."""
        rows = side.select(F.col(words).alias("w")).filter("w is not null").distinct()
        rows = rows.select("w", F.explode(rarest("w")).alias("e"))
        return rows.select(F.col("w").alias(words), F.col("e.band").alias("band"), F.element_at("w", F.col("e.band") + 1).alias("val"),
                           F.col("e.before").alias(f"{words}_before"))

    cand = looked_up(q, "qw").hint("merge").join(looked_up(c, "cw"), ["band", "val"])
    # keep the pair only at the rarest word that both share
    shared = reduce(lambda x, y: x.bitwiseOR(y), [F.when(F.col("qw")[i] == F.col("cw")[i], F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
                                                  for i in range(n_words)])
    cand = cand.filter(shared.bitwiseAND(F.col("qw_before").bitwiseOR(F.col("cw_before"))) == 0).select("qw", "cw")
    near = cand.filter(hamming(F.col("qw"), F.col("cw"), n_words) <= radius)
    return near.hint("merge").join(q, "qw").hint("merge").join(c, "cw").select("qk", "ck", "qw", "cw")


def _band_entries(words: str, n_words: int, radius: int, sparse_top: bool) -> Column:
    """Array of (t, j, v) band entries: word t, 16-bit band j, value v."""
    w = F.col(words)
    structs = []
    for t in range(n_words):
        for j in range(64 // BAND_BITS):
            structs.append(F.struct(F.lit(t).alias("t"), F.lit(j).alias("j"),
                                    slice16(w[t], j).alias("v")))
    entries = F.array(*structs)
    if not sparse_top:
        return entries
    # word t takes part when every word above it holds at most `radius` bits in
    # total and no higher word has been skipped for being too dense
    above = [F.lit(0)] * n_words
    acc = F.lit(0)
    for t in range(n_words - 1, -1, -1):
        above[t] = acc
        acc = acc + F.bit_count(w[t])
    top_nonzero = F.coalesce(
        *[F.when(w[t] != 0, F.lit(t)) for t in range(n_words - 1, -1, -1)], F.lit(0))
    above_arr = F.array(*above)
    return F.filter(entries, lambda e: (e["t"] <= top_nonzero)
                    & (F.element_at(above_arr, e["t"] + 1) <= radius))


def band_limits(radius: int, bands: int) -> list[int]:
    """For each band, the bits that may differ there; a negative limit leaves the band out.

    If every band exceeded its limit, the total would be at least the sum of the limits plus the number of bands.
    Limits that sum to ``radius - bands + 1`` put that beyond the radius, so no pair is missed.
    """
    least, more = divmod(radius - bands + 1, bands)
    return [least + (b < more) for b in range(bands)]


def _probe_scheme(q: DataFrame, c: DataFrame, n_words: int, radius: int, sparse_top: bool) -> DataFrame:
    bands_per_word = 64 // BAND_BITS
    if sparse_top:
        # the bands of one word; its lowest is left out, as it is zero for nearly all rounded values
        limits = [-1, *band_limits(radius, bands_per_word - 1)] * n_words
    else:
        limits = band_limits(radius, bands_per_word * n_words)
    used = [i for i, limit in enumerate(limits) if limit >= 0]

    def entries(words: str) -> Column:
        kept = F.array(*[F.lit(i) for i in used])
        return F.filter(_band_entries(words, n_words, radius, sparse_top),
                        lambda e: F.array_contains(kept, e["t"] * bands_per_word + e["j"]))

    def masks(band: Column) -> Column:
        by_limit = {}
        for i in used:
            by_limit.setdefault(limits[i], []).append(i)
        return F.coalesce(*[F.when(band.isin(bands), F.expr(f"array({','.join(map(str, probe_masks(BAND_BITS, limit)))})"))
                            for limit, bands in by_limit.items()])

    qe = q.select("qk", "qw", F.explode(entries("qw")).alias("e"))
    qe = qe.select("qk", "qw", F.col("e.t").alias("t"), F.col("e.j").alias("j"),
                   F.explode(F.transform(masks(F.col("e.t") * bands_per_word + F.col("e.j")),
                                         lambda x: F.col("e.v").bitwiseXOR(x))).alias("v"))
    ce = c.select("ck", "cw", F.explode(entries("cw")).alias("e"))
    ce = ce.select("ck", "cw", F.col("e.t").alias("t"), F.col("e.j").alias("j"), F.col("e.v").alias("v"))
    cand = qe.hint("merge").join(ce, ["t", "j", "v"])

    def near(t: int, j: int) -> Column:
        apart = F.bit_count(slice16(F.col("qw")[t], j).bitwiseXOR(slice16(F.col("cw")[t], j)))
        return apart <= limits[t * bands_per_word + j]

    # keep the pair only at its first meeting point (t, j) in scan order
    conds = []
    if sparse_top:
        # both sides have entries at min(top(q), top(c)); only that word counts
        def top(col: str) -> Column:
            w = F.col(col)
            return F.coalesce(*[F.when(w[t] != 0, F.lit(t)) for t in range(n_words - 1, -1, -1)], F.lit(0))
        cand = cand.filter(F.col("t") == F.least(top("qw"), top("cw")))
        for j in range(bands_per_word):
            conds.append((F.col("j") <= j) | ~F.coalesce(*[
                F.when(F.col("t") == t, near(t, j)) for t in range(n_words)]))
    else:
        for t, j in (divmod(i, bands_per_word) for i in used):
            earlier = (F.col("t") > t) | ((F.col("t") == t) & (F.col("j") > j))
            conds.append(~earlier | ~near(t, j))
    return cand.filter(_all(conds)).select("qk", "ck", "qw", "cw")


def _blocks_scheme(q: DataFrame, c: DataFrame, radius: int, block: int) -> DataFrame:
    """(qk, ck, distance) of all pairs within the radius."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        x, y, distance = near_words(matrix(left["qw"], np.int64), matrix(right["cw"], np.int64), radius)
        return pa.table({"qk": left["qk"].take(x), "ck": right["ck"].take(y), "distance": pa.array(distance, pa.int32())})

    kinds = [side.schema[key].dataType.simpleString() for side, key in ((q, "qk"), (c, "ck"))]
    q, c = q.filter("qw is not null"), c.filter("cw is not null")
    return compare_in_blocks(q, c, "qk", "ck", compare, "qk {}, ck {}, distance int".format(*kinds), block)


def hamming_join(queries: DataFrame, corpus: DataFrame, radius: int, n_words: int,
                 q_key: str = "fp", c_key: str = "fp", words: str = "words",
                 scheme: str | None = None, block: int = BLOCK) -> DataFrame:
    """All (query, corpus) pairs of fingerprints within ``radius`` bits, exactly.

    ``queries`` and ``corpus`` hold a key and a word array; both should be
    distinct. Returns (q_key, c_key, distance); with equal key names the
    columns are named ``q_<key>`` and ``c_<key>``. ``block`` is for the scheme
    ``blocks``: the rows of each side compared at a time.
    """
    if scheme is None:
        scheme = "words" if n_words > radius else "blocks"
    q = queries.select(F.col(q_key).alias("qk"), F.col(words).alias("qw"))
    c = corpus.select(F.col(c_key).alias("ck"), F.col(words).alias("cw"))
    out_q, out_c = (f"q_{q_key}", f"c_{c_key}") if q_key == c_key else (q_key, c_key)
    if scheme == "blocks":
        return _blocks_scheme(q, c, radius, block).withColumnsRenamed({"qk": out_q, "ck": out_c})
    if scheme == "words":
        cand = _words_scheme(q, c, n_words, radius)
    elif scheme == "probe":
        cand = _probe_scheme(q, c, n_words, radius, sparse_top=False)
    elif scheme == "sparse_top":
        cand = _probe_scheme(q, c, n_words, radius, sparse_top=True)
    else:
        raise ValueError(scheme)
    dist = hamming(F.col("qw"), F.col("cw"), n_words)
    return (cand.withColumn("distance", dist).filter(F.col("distance") <= radius)
            .select(F.col("qk").alias(out_q), F.col("ck").alias(out_c), "distance"))


def score_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                n_words: int, words: str = "words") -> DataFrame:
    """Add the Hamming distance between the fingerprints of each pair's two sides.

    ``left`` and ``right`` map keys to word arrays; missing sides give null.
    """
    lw = left.select(F.col(left_key), F.col(words).alias("_lw"))
    rw = right.select(F.col(right_key), F.col(words).alias("_rw"))
    scored = pairs.join(lw, left_key, "left").join(rw, right_key, "left")
    return scored.withColumn("distance", hamming(F.col("_lw"), F.col("_rw"), n_words)).drop("_lw", "_rw")


def nearest_first(matches: DataFrame, group: str, order: list[str], rank_col: str = "rank") -> DataFrame:
    """1-based rank within ``group`` by ``order`` (ascending)."""
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc() for c in order])
    return matches.withColumn(rank_col, F.row_number().over(w))


def top_k(matches: DataFrame, group: list[str], order: list[str], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows per group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc() for c in order])
    return matches.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def nearest_match(matches: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the smallest match by ``order``, found by a partial aggregate."""
    best = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    out = matches.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + carry])
