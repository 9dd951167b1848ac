"""Declared schemas and readers for the registry's tables.

Every table is read with an explicit schema so that a changed or partly
written file fails loudly instead of being inferred into something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mirrorscan.session import keep_batches_short

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("caption", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line_text", T.StringType()),
])

UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TAKEDOWN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("requester_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

ACCOUNT_REMOVALS = T.StructType([
    T.StructField("removal_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("requested_by", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

IMAGE_VECTORS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

COPY_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("is_copy", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

UPLOAD_VECTORS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

IMAGE_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("replaced_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

PHOTOS = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "images": IMAGES,
    "manifest_lines": MANIFEST_LINES,
    "uploads": UPLOADS,
    "accounts": ACCOUNTS,
    "takedown_requests": TAKEDOWN_REQUESTS,
    "account_removals": ACCOUNT_REMOVALS,
    "image_vectors": IMAGE_VECTORS,
    "copy_reviews": COPY_REVIEWS,
    "upload_vectors": UPLOAD_VECTORS,
    "image_revisions": IMAGE_REVISIONS,
    "photos": PHOTOS,
    "mobile_uploads": UPLOADS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the registry under ``root`` with its declared schema."""
    keep_batches_short(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
