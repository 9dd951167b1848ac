"""Jobs over the stored objects: decoding, quarantine, profiles and identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.decode import image_features
from mirrorscan.operators.heavy import drop_repeats
from mirrorscan.operators.manifest import filter_media
from mirrorscan.plans.catalog import image_catalog
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table

FLAT8 = "0" * 16


def _distinct_objects(spark: SparkSession, root: str) -> DataFrame:
    # Rows equal in image_id are copies; drop them before the bytes are decoded.
    return drop_repeats(read_table(spark, root, "images").select("image_id", "content"), "image_id")


def decode_images(spark: SparkSession, root: str) -> DataFrame:
    """Every stored object as pixels with a validity flag, whatever its name says."""
    out = image_features(_distinct_objects(spark, root), ("valid", "width", "height", "channels", "pixels"))
    return out.select("image_id", "valid", "width", "height", "channels", "pixels")


def gray_images(spark: SparkSession, root: str) -> DataFrame:
    """Valid images as one 8-bit gray channel."""
    out = image_features(_distinct_objects(spark, root), ("valid", "width", "height", "gray"))
    return out.filter("valid").select("image_id", "width", "height", "gray")


def resized_images(spark: SparkSession, root: str) -> DataFrame:
    """Valid gray images resampled to the 9 x 8 grid of the size-8 fingerprint."""
    out = image_features(_distinct_objects(spark, root), ("valid", "resized8"))
    return out.filter("valid").select("image_id", F.col("resized8").alias("pixels"))


def image_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Size-8 difference hash of every valid stored image."""
    return (image_catalog(spark, root).filter("valid")
            .select("image_id", "width", "height", F.col("fp8").alias("fp")))


def image_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that cannot be indexed, with the reason; written to their own table."""
    bad = (image_catalog(spark, root).filter(~F.col("valid"))
           .select("image_id", "bucket", "object_key", "owner_id", "byte_size",
                   F.col("content_length").alias("actual_size"), "reason"))
    path = store.write_version(bad, "image_quarantine", {"source": root})
    return store.read_version(spark, path)


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per storage bucket: counts, validity, bytes and picture sizes."""
    cat = image_catalog(spark, root)
    valid = F.col("valid")
    return cat.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(F.col("reason") == "missing", 1)).alias("n_missing"),
        F.coalesce(F.sum("content_length"), F.lit(0)).cast("bigint").alias("content_bytes"),
        F.count(F.when(valid & F.col("channels").isin(3, 4), 1)).alias("n_colour"),
        F.count(F.when(valid & (F.col("fp8") == FLAT8), 1)).alias("n_flat"),
        F.max(F.when(valid, F.col("width"))).alias("max_width"),
        F.max(F.when(valid, F.col("height"))).alias("max_height"),
    )


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Objects with byte-identical content (SHA-256 and length), whatever their key or owner."""
    cat = image_catalog(spark, root).filter(F.col("content_sha").isNotNull())
    groups = cat.groupBy("content_sha", "content_length").agg(
        F.min("image_id").alias("group_id"),
        F.count(F.lit(1)).alias("n_images"),
        F.countDistinct("owner_id").alias("n_owners"),
        F.countDistinct("bucket").alias("n_buckets"),
    )
    return groups.filter("n_images >= 2").select(
        "group_id", "n_images", "n_owners", "n_buckets", F.col("content_length").alias("byte_length"))


def pixel_identical_groups(spark: SparkSession, root: str) -> DataFrame:
    """Valid images whose decoded pixels are identical, even when the files differ."""
    cat = image_catalog(spark, root).filter("valid")
    groups = cat.groupBy("pixel_sha").agg(
        F.min("image_id").alias("group_id"),
        F.count(F.lit(1)).alias("n_images"),
        F.countDistinct("content_sha").alias("n_encodings"),
    )
    return groups.filter("n_images >= 2").select("group_id", "n_images", "n_encodings")


def filter_media_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects whose key names an allowed picture type; no bytes are read."""
    objects = read_table(spark, root, "images").select("image_id", "bucket", "object_key")
    return filter_media(objects.dropDuplicates(["image_id"])).select(
        "image_id", "bucket", "object_key", "extension")
