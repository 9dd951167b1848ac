"""Reports over the screening verdicts: exports, infringement alerts and uploader activity."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.heavy import rows_of
from mirrorscan.operators.manifest import key_extension
from mirrorscan.plans.index import load_index
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table
from mirrorscan.streaming.screening import screening_for


def final_verdicts(spark: SparkSession, root: str) -> DataFrame:
    s = screening_for(spark, root)
    s.run()
    return s.final_verdicts()


def export_file_name(bucket: str, key: str, extension: str | None) -> str:
    """Stable file name of an exported object: bucket folder, digest of the key, its extension."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()
    return f"{bucket}/{digest}.{extension or 'bin'}"


def _writer(folder: str):
    def run(batches):
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(folder)
        for pdf in batches:
            names = []
            for bucket, key, ext, content in zip(pdf["bucket"], pdf["object_key"], pdf["extension"],
                                                 pdf["content"]):
                name = export_file_name(bucket, key, ext)
                if content is not None:
                    filesystem.create_dir(f"{base}/{bucket}", recursive=True)
                    with filesystem.open_output_stream(f"{base}/{name}") as out:
                        out.write(content)
                names.append(name)
            yield pd.DataFrame({"image_id": pdf["image_id"], "file": names})
    return run


def export_objects(objects: DataFrame, folder: str) -> DataFrame:
    """Write each object's bytes to ``folder`` (any URI pyarrow can open); return (image_id, file)."""
    prepared = objects.select("image_id", "bucket", "object_key", "content",
                              key_extension(F.col("object_key")).alias("extension"))
    return prepared.mapInPandas(_writer(folder), "image_id long, file string")


def export_matched_images(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes of every corpus image named by a verdict, also written out as files."""
    verdicts = final_verdicts(spark, root).filter("found")
    named = verdicts.groupBy("image_id").agg(F.countDistinct("upload_id").alias("n_uploads"))
    objects = rows_of(read_table(spark, root, "images").select("image_id", "bucket", "object_key", "content"),
                      named, "image_id").dropDuplicates(["image_id"])
    out = objects.join(named, "image_id")
    path = store.write_version(out, "exports/matched", {"source": root}, tag="export")
    stored = store.read_version(spark, path)
    files = export_objects(stored, f"{path}/files")
    store.write_version(files, "exports/matched_files", {"export": path}, tag="export")
    return stored.select("image_id", "bucket", "object_key", "content", "n_uploads")


def infringement_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Found uploads whose matched image belongs to someone other than the uploader."""
    index, _ = load_index(spark, root)
    found = final_verdicts(spark, root).filter("found")
    joined = found.join(index.select("image_id", "owner_id"), "image_id")
    other = F.col("owner_id").isNotNull() & (F.col("account_id").isNull() | (F.col("account_id") != F.col("owner_id")))
    return joined.filter(other).select("upload_id", "account_id", "image_id", "owner_id", "distance")


def uploader_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per uploading account (anonymous as its own row): uploads, readable, found, alerts."""
    verdicts = final_verdicts(spark, root)
    alerts = infringement_alerts(spark, root).select("upload_id", F.lit(True).alias("_alert"))
    rows = verdicts.join(alerts, "upload_id", "left")
    return rows.groupBy("account_id").agg(
        F.countDistinct("upload_id").alias("n_uploads"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("found"), 1)).alias("n_found"),
        F.count(F.when(F.col("_alert"), 1)).alias("n_alerts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
