"""Validating and storing the raw upload feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.manifest import key_extension
from mirrorscan.plans.catalog import upload_catalog
from mirrorscan.sources import store
from mirrorscan.sources.tables import table_path

CLEAN_COLUMNS = ["upload_id", "account_id", "file_name", "extension", "valid", "width", "height",
                 "uploaded_at", "received_at"]


def trim_space(c: Column) -> Column:
    """Remove surrounding white space; null stays null."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_uploads(catalog: DataFrame) -> DataFrame:
    """Decoded upload rows -> the clean upload table columns."""
    name = trim_space(F.col("file_name"))
    return catalog.select(
        "upload_id", "account_id", name.alias("file_name"),
        key_extension(name, "/\\").alias("extension"),
        "valid", "width", "height", "uploaded_at", "received_at")


def merge_by_key(spark: SparkSession, fresh: DataFrame, name: str, key: str, tag: str) -> str:
    """Write a new version of ``name`` where rows of ``fresh`` replace earlier rows with the same key."""
    latest = store.latest_version(spark, name, tag=tag)
    merged = fresh
    if latest:
        merged = store.read_version(spark, latest).join(fresh.select(key), key, "left_anti").unionByName(fresh)
    return store.write_version(merged, name, {"key": key}, tag=tag)


def ingest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per upload, damaged files flagged; merged into the upload table."""
    clean = clean_uploads(upload_catalog(spark, root))
    feed = store.continued_key(spark, table_path(root, "uploads"))
    path = merge_by_key(spark, clean, f"uploads_clean/{feed}", "upload_id", "ingest")
    stored = store.read_version(spark, path)
    merge_by_key(spark, stored.filter(~F.col("valid")), f"uploads_quarantine/{feed}", "upload_id", "ingest")
    return stored.select(*CLEAN_COLUMNS)
