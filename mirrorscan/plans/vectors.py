"""Jobs over the model's embeddings: validation, storage and neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words
from mirrorscan.operators import vectors as vx
from mirrorscan.operators.matching import hamming_join
from mirrorscan.plans.index import load_index
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table, table_path

NEAR_COPY = 0.05  # squared Euclidean distance under which two embeddings are near copies
NEIGHBOURS = 5
LSH_BUCKET_LENGTH = 20.0  # bucket length of the random-projection signatures (5 tables)
LSH_TABLES = 5
ANN_BUCKET_LENGTH = 0.2  # bucket length of each projection, sized for the near-copy distance
ANN_BANDS = 10  # bands of the projection join; a pair meets when one band agrees
ANN_ROWS = 8  # projections per band that must all agree


def _vector_table_name(spark: SparkSession, root: str) -> str:
    return f"vector_table/{store.source_key(spark, [table_path(root, 'image_vectors')])}"


def _write_vectors(spark: SparkSession, root: str) -> str:
    current, bad = vx.current_vectors(read_table(spark, root, "image_vectors"))
    name = _vector_table_name(spark, root)
    store.write_version(bad, name.replace("vector_table", "vector_quarantine"), {"source": root}, tag="load")
    return store.write_version(current, name, {"source": root, "dim": vx.DIM}, tag="load")


def current_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The stored vector table for these embeddings, loading it once."""
    path = store.latest_version(spark, _vector_table_name(spark, root), tag="load")
    return store.read_version(spark, path or _write_vectors(spark, root))


def vector_partitions(spark: SparkSession, root: str):
    """k-means partitions of the current vector table, fitted once per table version."""
    path = store.latest_version(spark, _vector_table_name(spark, root), tag="load") or _write_vectors(spark, root)
    name = "vector_partitions/" + path.rstrip("/").split("/")[-2] + "/" + path.rstrip("/").split("/")[-1]
    members_path = store.latest_version(spark, name, tag="members")
    if members_path is None:
        members, centroids = vx.partition_vectors(store.read_version(spark, path).select("image_id", "embedding"))
        store.write_version(centroids, name, {"vectors": path}, tag="centroids")
        members_path = store.write_version(members, name, {"vectors": path}, tag="members")
    centroids_path = store.latest_version(spark, name, tag="centroids")
    cents = store.read_version(spark, centroids_path).collect()  # one row per partition
    centroids = spark.createDataFrame(cents, "part int, centroid array<double>, radius double")
    return store.read_version(spark, members_path), centroids


def load_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Validate embeddings and store one current vector per image."""
    return store.read_version(spark, _write_vectors(spark, root))


def vector_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Embedding rows that cannot be stored, with the reason; written to their own table."""
    current_vectors(spark, root)
    name = _vector_table_name(spark, root).replace("vector_table", "vector_quarantine")
    return store.read_version(spark, store.latest_version(spark, name, tag="load"))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other images of every stored embedding, exactly."""
    return vx.knn(current_vectors(spark, root).select("image_id", "embedding"), NEIGHBOURS, exact=True)


def approx_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """About five nearest neighbours per embedding, at a cost per embedding that doesn't grow with the table."""
    return vx.approximate_knn(current_vectors(spark, root).select("image_id", "embedding"), NEIGHBOURS)


def vector_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: how many others lie within the near-copy distance, and the nearest."""
    return vx.near_copies(current_vectors(spark, root).select("image_id", "embedding"), NEAR_COPY)


def projection_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Random-projection bucket per hash table for every stored embedding."""
    _, hashed = vx.projection_lsh(current_vectors(spark, root).select("image_id", "embedding"),
                                  LSH_BUCKET_LENGTH, LSH_TABLES)
    return hashed.select("image_id", "buckets")


def vector_ann_join(spark: SparkSession, root: str) -> DataFrame:
    """Candidate near copies from a banded random-projection LSH self-join, checked exactly."""
    vecs = current_vectors(spark, root).select("image_id", "embedding")
    return vx.projection_band_join(vecs, NEAR_COPY, ANN_BUCKET_LENGTH, ANN_BANDS, ANN_ROWS)


def missing_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Indexed images without a valid embedding, and whether they have any row at all."""
    index, _ = load_index(spark, root)
    rows = read_table(spark, root, "image_vectors").select("image_id").distinct()
    lacking = index.select("image_id", "bucket", "object_key").join(
        current_vectors(spark, root).select("image_id"), "image_id", "left_anti")
    flagged = lacking.join(rows.withColumn("_any", F.lit(True)), "image_id", "left")
    return flagged.select("image_id", "bucket", "object_key",
                          F.when(F.col("_any"), "invalid").otherwise("none").alias("reason"))


def hash_embedding_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the hash path and the embedding path each find a near copy the other misses."""
    index, params = load_index(spark, root)
    vecs = current_vectors(spark, root).select("image_id", "embedding")
    both = index.select("image_id", "fp", "words").join(vecs, "image_id")
    fps = both.groupBy("fp").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))
    pairs = hamming_join(fps, fps, int(params["radius"]), n_words(int(params["hash_size"])))
    near_fps = (pairs.filter(F.col("q_fp") != F.col("c_fp")).select(F.col("q_fp").alias("fp"))
                .unionByName(fps.filter("n >= 2").select("fp")).distinct())
    # nearly every image may have a near copy, so neither list of them is sent whole
    hash_near = both.select("image_id", "fp").join(near_fps.withColumn("hash_near", F.lit(True)).hint("merge"), "fp", "left")
    # only images that have a hash too count as near copies
    vec_near = vx.near_copies(both.select("image_id", "embedding"), NEAR_COPY).filter("n_close > 0")
    vec_near = vec_near.select("image_id", F.lit(True).alias("vector_near"))
    flags = hash_near.join(vec_near.hint("merge"), "image_id", "left").select(
        F.coalesce("hash_near", F.lit(False)).alias("hash_near"),
        F.coalesce("vector_near", F.lit(False)).alias("vector_near"))
    return flags.groupBy("hash_near", "vector_near").agg(F.count(F.lit(1)).alias("n_images"))
