"""Decoded-feature tables of the stored objects and of the uploads.

Decoding is the costly step, so each file of a source is decoded once and its
features are kept as a small table (no bytes) in the shared work folder; every
job that needs validity, sizes or fingerprints starts from it. Files added to a
source later are decoded alone and join the stored rows.

Duplicate rows are dropped after decoding: the bytes never enter a shuffle,
only the small feature rows do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorscan.functions.png import decode_png
from mirrorscan.operators.decode import SMALL_FEATURES, image_features
from mirrorscan.session import keep_batches_short
from mirrorscan.sources import store
from mirrorscan.sources.tables import SCHEMAS, table_path

IMAGE_COLUMNS = ["image_id", "bucket", "object_key", "owner_id", "registered_at",
                 "content_type", "byte_size", "content"]
UPLOAD_COLUMNS = ["upload_id", "account_id", "file_name", "content_type", "uploaded_at",
                  "received_at", "content"]


def catalog(spark: SparkSession, root: str, table: str, columns: list[str], key: str, features: tuple[str, ...] = SMALL_FEATURES,
            decode=decode_png) -> DataFrame:
    """One row per ``key`` of a table with ``columns`` and the decoded ``features`` of its content."""
    keep_batches_short(spark)
    def build(files: list[str]) -> DataFrame:
        rows = spark.read.schema(SCHEMAS[table]).parquet(*files).select(*columns)
        return image_features(rows, features, decode=decode).dropDuplicates([key])
    return store.extend(spark, f"{table}_catalog", table_path(root, table), {"features": list(features)}, key, build)


def image_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct image_id with its decoded features (no bytes)."""
    return catalog(spark, root, "images", IMAGE_COLUMNS, "image_id")


def upload_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct upload_id with its decoded features (no bytes)."""
    return catalog(spark, root, "uploads", UPLOAD_COLUMNS, "upload_id")


def upload_feed(spark: SparkSession, root: str, features: tuple[str, ...] = SMALL_FEATURES) -> DataFrame:
    """Both upload feeds as one catalog; if both have an upload, the row of ``uploads`` counts."""
    web, mobile = (catalog(spark, root, table, UPLOAD_COLUMNS, "upload_id", features) for table in ("uploads", "mobile_uploads"))
    return web.unionByName(mobile.join(web.select("upload_id"), "upload_id", "left_anti"))
