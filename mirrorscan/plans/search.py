"""Searching uploads and reviewed pairs against stored fingerprints."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words
from mirrorscan.operators.blocks import BLOCK, compare_in_blocks, matrix, nearest_words
from mirrorscan.operators.index import fingerprint_columns
from mirrorscan.operators.matching import hamming_join, nearest_match, score_pairs, top_k
from mirrorscan.operators.ordering import rank_within
from mirrorscan.plans.catalog import image_catalog, upload_catalog
from mirrorscan.plans.index import load_index
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table

SMALL_RADIUS = 10  # radius of the size-8 search
MAX_SWEEP = 16  # largest radius shown by the sweep
REVIEW_RADII = 64  # radii 0..64 scored against the reviewers


def _fingerprints(df: DataFrame, key: str, hash_size: int) -> DataFrame:
    fp, words = fingerprint_columns(hash_size)
    return df.filter("valid").select(key, F.col(fp).alias("fp"), F.col(words).alias("words"))


def _distinct_fps(df: DataFrame) -> DataFrame:
    return df.groupBy("fp").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"),
                                F.min(df.columns[0]).alias("min_key"))


def fingerprint_matches(queries: DataFrame, corpus: DataFrame, q_key: str, c_key: str,
                        radius: int, hash_size: int, scheme: str | None = None) -> DataFrame:
    """(q_key, c_key, fp, distance) for every query/corpus pair within ``radius``.

    Both sides are first reduced to distinct fingerprints, so copies shared by
    many images are compared once; the pairs are then expanded to rows.
    """
    pairs = hamming_join(_distinct_fps(queries), _distinct_fps(corpus), radius, n_words(hash_size),
                         scheme=scheme)
    q = queries.select(q_key, F.col("fp").alias("q_fp"))
    c = corpus.select(c_key, F.col("fp").alias("c_fp"))
    return (pairs.join(q, "q_fp").join(c, "c_fp")
            .select(q_key, c_key, F.col("c_fp").alias("fp"), "distance"))


def nearest_image(queries: DataFrame, corpus: DataFrame, q_key: str, c_key: str, radius: int, hash_size: int,
                  order: list[str]) -> DataFrame:
    """``q_key`` and ``order`` of each query's first match within ``radius``.

    ``order`` may name distance, fp and ``c_key``. The smallest ``c_key`` stands for all rows of a fingerprint, so
    popular copies are never expanded.
    """
    named = _distinct_fps(corpus.select(c_key, "fp", "words"))
    pairs = hamming_join(_distinct_fps(queries), named, radius, n_words(hash_size)).withColumnRenamed("c_fp", "fp")
    pairs = pairs.join(named.select("fp", F.col("min_key").alias(c_key)), "fp")
    best = nearest_match(pairs, "q_fp", order, [])
    return best.join(queries.select(q_key, F.col("fp").alias("q_fp")), "q_fp").select(q_key, *order)


def search_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every indexed image within the index's radius of each valid upload, nearest first."""
    index, params = load_index(spark, root)
    hash_size, radius = int(params["hash_size"]), int(params["radius"])
    queries = _fingerprints(upload_catalog(spark, root), "upload_id", hash_size)
    corpus = index.select("image_id", "fp", "words")
    matches = fingerprint_matches(queries, corpus, "upload_id", "image_id", radius, hash_size)
    matches = matches.join(index.select("image_id", "object_key"), "image_id")
    ranked = rank_within(matches, ["upload_id"], ["distance", "fp", "image_id"], "rank")
    return ranked.select("upload_id", "image_id", "object_key", "distance", "rank")


def _small_search(spark: SparkSession, root: str, radius: int) -> DataFrame:
    queries = _fingerprints(upload_catalog(spark, root), "upload_id", 8)
    corpus = _fingerprints(image_catalog(spark, root), "image_id", 8)
    return fingerprint_matches(queries, corpus, "upload_id", "image_id", radius, 8)


def range_join_8(spark: SparkSession, root: str) -> DataFrame:
    """Every upload / stored image pair within 10 bits at hash size 8."""
    return _small_search(spark, root, SMALL_RADIUS).select("upload_id", "image_id", "distance")


def upload_verdicts_8(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per upload at size 8: its nearest stored image, or not found."""
    found = upload_catalog(spark, root)
    best = nearest_image(_fingerprints(found, "upload_id", 8), _fingerprints(image_catalog(spark, root), "image_id", 8),
                         "upload_id", "image_id", SMALL_RADIUS, 8, ["distance", "image_id"])
    uploads = found.select("upload_id", "valid")
    out = uploads.join(best, "upload_id", "left")
    return out.select("upload_id", "valid", F.col("image_id").isNotNull().alias("found"),
                      "image_id", "distance")


def radius_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Pairs, uploads found and fingerprints reached for every radius 0..16 at size 8."""
    queries = _fingerprints(upload_catalog(spark, root), "upload_id", 8)
    corpus = _fingerprints(image_catalog(spark, root), "image_id", 8)
    qf, cf = _distinct_fps(queries), _distinct_fps(corpus)
    pairs = hamming_join(qf, cf, MAX_SWEEP, 1)
    store.work_root(spark)  # makes sure checkpoints have a folder
    pairs = (pairs.join(qf.select(F.col("fp").alias("q_fp"), F.col("n").alias("n_q")), "q_fp")
             .join(cf.select(F.col("fp").alias("c_fp"), F.col("n").alias("n_c")), "c_fp")).checkpoint()  # used three times
    by_pairs = pairs.groupBy(F.col("distance").alias("radius")).agg(
        F.sum(F.col("n_q") * F.col("n_c")).alias("d_pairs"))
    by_query = (pairs.groupBy("q_fp").agg(F.min("distance").alias("d"), F.first("n_q").alias("n_q"))
                .groupBy(F.col("d").alias("radius")).agg(F.sum("n_q").alias("d_uploads")))
    by_fp = (pairs.groupBy("c_fp").agg(F.min("distance").alias("d"))
             .groupBy(F.col("d").alias("radius")).agg(F.count(F.lit(1)).alias("d_fps")))
    radii = spark.range(0, MAX_SWEEP + 1).select(F.col("id").cast("int").alias("radius"))
    hist = radii.join(by_pairs, "radius", "left").join(by_query, "radius", "left").join(by_fp, "radius", "left")
    # the histogram has one row per radius, so a running sum over it is tiny
    from pyspark.sql import Window
    w = Window.orderBy("radius").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select(
        "radius",
        F.coalesce(F.sum("d_pairs").over(w), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce(F.sum("d_uploads").over(w), F.lit(0)).cast("bigint").alias("n_uploads_found"),
        F.coalesce(F.sum("d_fps").over(w), F.lit(0)).cast("bigint").alias("n_fingerprints"),
    )


def nearest_images(queries: DataFrame, corpus: DataFrame, q_key: str, c_key: str, k: int,
                   hash_size: int, radii: tuple = (), scan_block: int = BLOCK) -> DataFrame:
    """The k nearest corpus rows of every query by (distance, c_key), whatever the distance.

    Every distinct query fingerprint is compared with every distinct corpus fingerprint, in blocks of at most about
    ``scan_block`` of each, which keep the k best per query. Where most queries have copies in the corpus, ``radii``
    may name distances to try first: a query with at least k corpus rows within one has its k nearest there and
    leaves the search.
    """
    nw = n_words(hash_size)
    qf = _distinct_fps(queries).select("fp", "words")
    cf = _distinct_fps(corpus).select("fp", "words", F.col("min_key").alias("min_c"), "n")
    store.work_root(queries.sparkSession)  # makes sure checkpoints have a folder
    pending = qf
    found = []
    for r in radii:
        near = hamming_join(pending, cf.select("fp", "words"), r, nw)
        near = near.join(cf.select(F.col("fp").alias("c_fp"), "min_c", "n"), "c_fp")
        counts = near.groupBy("q_fp").agg(F.sum("n").alias("_within"))
        done = counts.filter(F.col("_within") >= k).select("q_fp")
        found.append(near.join(done, "q_fp", "left_semi").select("q_fp", "c_fp", "distance", "min_c"))
        # the still-open queries are few after each round; cut the lineage here
        pending = pending.join(done.withColumnRenamed("q_fp", "fp"), "fp", "left_anti").checkpoint(eager=True)

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("min_c")  # of equally near fingerprints, that with the smallest key comes first
        x, y, distance = nearest_words(matrix(left["words"], np.int64), matrix(right["words"], np.int64), k)
        return pa.table({"q_fp": left["fp"].take(x), "c_fp": right["fp"].take(y), "distance": pa.array(distance, pa.int32()),
                         "min_c": right["min_c"].take(y)})

    fp_pairs = reduce(DataFrame.unionByName, found, compare_in_blocks(
        pending, cf.drop("n"), "fp", "fp", nearest, "q_fp string, c_fp string, distance int, min_c long", scan_block))
    # the k nearest images lie in the k nearest fingerprints by (distance, smallest key)
    best_fps = top_k(fp_pairs, ["q_fp"], ["distance", "min_c"], k, "_r").drop("_r")
    members = top_k(corpus.select(F.col("fp").alias("c_fp"), c_key), ["c_fp"], [c_key], k, "_m").drop("_m")
    cand = best_fps.join(members, "c_fp").select("q_fp", c_key, "distance")
    best = top_k(cand, ["q_fp"], ["distance", c_key], k, "rank")
    q = queries.select(q_key, F.col("fp").alias("q_fp"))
    return best.join(q, "q_fp").select(q_key, c_key, "distance", "rank")


def _nearest_stored(spark: SparkSession, root: str, k: int) -> DataFrame:
    queries = _fingerprints(upload_catalog(spark, root), "upload_id", 8)
    corpus = _fingerprints(image_catalog(spark, root), "image_id", 8)
    return nearest_images(queries, corpus, "upload_id", "image_id", k, 8)


def nearest_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """For each valid upload, the five stored images with the nearest size-8 fingerprints."""
    return _nearest_stored(spark, root, 5)


QUANTILES = (0.5, 0.9, 0.99)


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of each upload's nearest size-8 distance, by a one-pass sketch."""
    nearest = _nearest_stored(spark, root, 1)
    q = nearest.agg(F.percentile_approx("distance", list(QUANTILES), 10000).alias("d"))
    return q.select(F.posexplode("d").alias("i", "distance")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("distance").cast("int"))


def score_review_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewed (upload, image) pair with its size-32 Hamming distance."""
    reviews = read_table(spark, root, "copy_reviews").select("review_id", "upload_id", "image_id", "is_copy")
    uploads = _fingerprints(upload_catalog(spark, root), "upload_id", 32)
    images = _fingerprints(image_catalog(spark, root), "image_id", 32)
    scored = score_pairs(reviews, uploads, images, "upload_id", "image_id", n_words(32))
    return scored.select("review_id", "upload_id", "image_id", "is_copy", "distance")


def review_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of 'distance <= r' against the reviewers, r = 0..64."""
    from pyspark.sql import Window
    pairs = score_review_pairs(spark, root)
    # pairs beyond the largest radius, or without a distance, land in one extra
    # row, so the running sums end with the totals and no join is needed
    radius = F.when(F.col("distance") <= REVIEW_RADII, F.col("distance")).otherwise(F.lit(REVIEW_RADII + 1))
    hist = pairs.groupBy(radius.alias("radius")).agg(
        F.count(F.when(F.col("is_copy"), 1)).alias("h_pos"),
        F.count(F.when(~F.col("is_copy"), 1)).alias("h_neg"))
    radii = spark.range(0, REVIEW_RADII + 2).select(F.col("id").cast("int").alias("radius"))
    # the histogram has one row per radius, so windows over it are tiny
    w = Window.orderBy("radius").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("radius").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = radii.join(hist, "radius", "left").select(
        "radius",
        F.coalesce(F.sum("h_pos").over(w), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum("h_neg").over(w), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum("h_pos").over(whole), F.lit(0)).cast("bigint").alias("pos"),
        F.coalesce(F.sum("h_neg").over(whole), F.lit(0)).cast("bigint").alias("neg"),
    ).filter(F.col("radius") <= REVIEW_RADII)
    return out.select(
        "radius", "tp", "fp",
        (F.col("pos") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("neg") - F.col("fp")).cast("bigint").alias("tn"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).alias("recall"),
    )


def tune_radius(spark: SparkSession, root: str) -> DataFrame:
    """The size-32 radius with the best F1 against the reviewers (smallest on ties)."""
    acc = review_accuracy(spark, root)
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = acc.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)))
    best = scored.orderBy(F.col("f1").desc(), F.col("radius").asc()).limit(1)
    return best.select("radius", "f1", "precision", "recall")
