"""Key listings and file-type filters."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Picture types accepted by the upload allow-list.
PICTURE_EXTENSIONS = ("png", "jpg", "jpeg", "gif")

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def clean_listing(lines: DataFrame) -> DataFrame:
    """Raw listing lines -> one row per (bucket, object_key) with its line count.

    The bucket is the first path segment of the listing's name; the key is the
    line with surrounding spaces, tabs and line-end characters removed. Empty
    lines are dropped; everything else, comment-looking lines included, is a key.
    """
    keys = lines.select(
        F.substring_index("list_name", "/", 1).alias("bucket"),
        F.regexp_replace("line_text", _EDGE_SPACE, "").alias("object_key"),
    ).filter(F.length("object_key") > 0)
    return keys.groupBy("bucket", "object_key").agg(F.count(F.lit(1)).alias("n_lines"))


def read_listing_files(spark: SparkSession, base: str) -> DataFrame:
    """Listing text files under ``base`` -> (list_name, line_text).

    ``list_name`` is the file's path relative to ``base``; its first segment is
    the storage bucket, as in ``<bucket>/lists/urls_000.txt``.
    """
    inside = F.split_part(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))),
                          F.lit(urlsplit(base).path.rstrip("/") + "/"), F.lit(2))
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(base)
    return text.select(inside.alias("list_name"), F.col("value").alias("line_text"))


def key_extension(key: Column, separators: str = "/") -> Column:
    """Lower-cased text after the last '.' of the key's last path segment, or null."""
    last = key
    for sep in separators:
        last = F.substring_index(last, sep, -1)
    return F.when(last.contains("."), F.lower(F.substring_index(last, ".", -1)))


def filter_media(objects: DataFrame, extensions=PICTURE_EXTENSIONS, key_col: str = "object_key") -> DataFrame:
    """Keep rows whose key names an allowed picture type; adds ``extension``."""
    allowed = [e.lower() for e in extensions]
    return (objects.withColumn("extension", key_extension(F.col(key_col)))
            .filter(F.col("extension").isin(allowed)))
