"""Keep a fingerprint index in step with picture files in storage, reading only files that are new or were replaced.

Each run lists the storage folder and compares sizes and modification times with what the last run left. The result is
one table per run, with a row for every file. It holds the file's fingerprint once a key listing names its image, so
files that aren't listed yet are never read, and it is both the index and the memory of the next run. A run is complete
with that one table, so a stopped run leaves no trace and is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.decode import image_features
from mirrorscan.operators.manifest import clean_listing, read_listing_files
from mirrorscan.sources import objects, store

FACTS = ["bucket", "object_key", "listed"]
FEATURES = ["valid", "fp", "words"]


def _current(spark: SparkSession, listings: str, folder: str, registry: DataFrame) -> DataFrame:
    """Every registered file that is in storage now, and whether a listing names it."""
    files = objects.list_files(spark, folder).groupBy("image_id").agg(F.max(F.struct("modified", "size", "path")).alias("f"))
    listed = clean_listing(read_listing_files(spark, listings)).select("bucket", "object_key", F.lit(True).alias("listed"))
    return (files.select("image_id", "f.*").join(registry.select("image_id", "bucket", "object_key"), "image_id")
            .join(listed, ["bucket", "object_key"], "left").withColumn("listed", F.coalesce("listed", F.lit(False))))


def sync_index(spark: SparkSession, listings: str, folder: str, registry: DataFrame, name: str, run: int | None = None) -> str:
    """Bring the index ``name`` up to date with storage; return its current version.

    ``listings`` holds text files of object keys, in subfolders named by bucket. ``folder`` holds the pictures, named by image
    id. ``registry`` gives the (image_id, bucket, object_key) of each image, once. ``run`` numbers this run; by default one
    more than the last version's. A run that finds nothing changed writes no version.
    """
    latest = store.latest_version(spark, name, tag="sync")
    now = _current(spark, listings, folder, registry)
    if latest is None:
        run = run or 1
        files = now.withColumns({"run": F.lit(run), "valid": F.lit(None).cast("boolean"), "fp": F.lit(None).cast("string"),
                                 "words": F.lit(None).cast("array<long>")}).checkpoint()
    else:
        run = run or store.read_params(spark, latest)["run"] + 1
        before = store.read_version(spark, latest)
        old = before.select("image_id", "modified", "size", "run", *FEATURES, F.struct(*FACTS).alias("facts"))
        files = (now.join(old, ["image_id", "modified", "size"], "left")
                 .withColumn("changed", ~F.struct(*FACTS).eqNullSafe(F.col("facts"))).drop("facts")
                 .withColumn("run", F.coalesce("run", F.lit(run))).checkpoint())
        if files.filter("changed").isEmpty() and files.count() == before.count():
            return latest
        files = files.drop("changed")
    unread = F.col("listed") & F.col("valid").isNull()
    kept = [*FACTS, "image_id", "modified", "size", "path", "run"]
    fresh = image_features(files.filter(unread).select(*kept, F.col("path").alias("content")), ("valid", "fp32", "words32"),
                           load=objects.read_file)
    fresh = fresh.withColumnsRenamed({"fp32": "fp", "words32": "words"})
    state = files.filter(~unread).select(*kept, *FEATURES).unionByName(fresh)
    return store.write_version(state, name, {"run": run, "hash_size": 32, "radius": 10}, tag="sync")


def indexed_images(spark: SparkSession, version: str) -> DataFrame:
    """The listed images of a version whose present file is a valid picture."""
    return store.read_version(spark, version).filter("listed and valid").select(
        "image_id", "bucket", "object_key", "fp", "words", "run")
