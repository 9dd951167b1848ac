"""Screening pictures for copies that the plain upload search misses: photographs, turned copies, and edits that only embeddings show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import ORIENTATIONS, n_words
from mirrorscan.functions.jpeg import decode_picture
from mirrorscan.operators import vectors as vx
from mirrorscan.operators.matching import hamming_join
from mirrorscan.plans.catalog import catalog, image_catalog, upload_catalog, upload_feed
from mirrorscan.plans.index import load_index
from mirrorscan.plans.search import SMALL_RADIUS, nearest_image
from mirrorscan.plans.vectors import NEAR_COPY, vector_partitions
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table


def screen_photos(spark: SparkSession, root: str) -> DataFrame:
    """The stored image nearest to each delivered photograph at hash size 8; unreadable photos go to a quarantine table."""
    photos = catalog(spark, root, "photos", ["photo_id", "object_key", "account_id", "delivered_at", "content"], "photo_id",
                     decode=decode_picture)
    damaged = photos.filter("not valid").select("photo_id", "object_key", "account_id", "content_length", "reason")
    store.write_version(damaged, "photo_quarantine", {"source": root})
    queries, corpus = (rows.filter("valid").select(key, F.col("fp8").alias("fp"), F.col("words8").alias("words"))
                       for rows, key in ((photos, "photo_id"), (image_catalog(spark, root), "image_id")))
    best = nearest_image(queries, corpus, "photo_id", "image_id", SMALL_RADIUS, 8, ["distance", "image_id"])
    return photos.join(best, "photo_id", "left").select(
        "photo_id", "valid", "width", "height", F.col("fp8").alias("fp"), "image_id", "distance")


def flipped_copy_search(spark: SparkSession, root: str) -> DataFrame:
    """Indexed images that an upload matches once it is mirrored or turned, and how; each upload is decoded once."""
    index, params = load_index(spark, root)
    turned = upload_feed(spark, root, ("valid", "turned32")).filter("valid").select(
        "upload_id", F.posexplode("turned32").alias("way", "turned")).select("upload_id", "way", "turned.*")
    queries, corpus = (rows.groupBy("fp").agg(F.first("words").alias("words")) for rows in (turned, index))
    pairs = hamming_join(queries, corpus, int(params["radius"]), n_words(int(params["hash_size"])))
    # one row per upload and fingerprint, before copies of popular images are listed
    best = (turned.select("upload_id", "way", F.col("fp").alias("q_fp")).join(pairs, "q_fp")
            .groupBy("upload_id", F.col("c_fp").alias("fp")).agg(F.min(F.struct("distance", "way")).alias("best")))
    name = F.element_at(F.array(*map(F.lit, ORIENTATIONS)), F.col("best.way") + 1)
    return best.join(index.select("image_id", "fp"), "fp").select("upload_id", "image_id", name.alias("orientation"), "best.distance")


def combined_upload_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The nearest indexed image of each upload by fingerprint and by embedding, and which of the two found one.

    Uploads without a valid embedding are judged by fingerprint alone; unusable embeddings go to a quarantine table.
    """
    index, params = load_index(spark, root)
    uploads = upload_catalog(spark, root)
    queries = uploads.filter("valid").select("upload_id", F.col("fp32").alias("fp"), F.col("words32").alias("words"))
    by_hash = nearest_image(queries, index, "upload_id", "image_id", int(params["radius"]), int(params["hash_size"]),
                            ["distance", "fp", "image_id"])
    rows = read_table(spark, root, "upload_vectors").withColumnRenamed("upload_id", "image_id")
    current, bad = vx.current_vectors(rows)
    store.write_version(bad.withColumnRenamed("image_id", "upload_id"), "upload_vector_quarantine", {"source": root})
    members, centroids = vector_partitions(spark, root)
    indexed = members.join(index.select("image_id"), "image_id", "left_semi")
    by_vector = vx.nearest_within(current.select("image_id", "embedding"), NEAR_COPY, (indexed, centroids))
    found_by = (F.when(F.col("hash_image_id").isNotNull() & F.col("vector_image_id").isNotNull(), "both")
                .when(F.col("hash_image_id").isNotNull(), "hash").when(F.col("vector_image_id").isNotNull(), "vector").otherwise("none"))
    return (uploads.select("upload_id")
            .join(by_hash.select("upload_id", F.col("image_id").alias("hash_image_id"), F.col("distance").alias("hash_distance")),
                  "upload_id", "left")
            .join(by_vector.select(F.col("image_id").alias("upload_id"), F.col("neighbor_id").alias("vector_image_id"),
                                   F.col("distance").alias("vector_distance")), "upload_id", "left")
            .withColumn("found_by", found_by))
