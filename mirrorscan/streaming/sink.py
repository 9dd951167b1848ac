"""Replay-safe micro-batch output without a transactional table format.

A ``foreachBatch`` writer may run the same batch twice after a failure. Each
run writes its rows to a fresh attempt folder ``batch=<id>/attempt=<uuid>``;
Spark's ``_SUCCESS`` marker makes an attempt complete. Readers take the rows
of complete attempts only and keep one row per key, so a replayed batch adds
nothing and a half-written attempt is never seen. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.sources.store import _hadoop

ANY_AGE = "36500d"  # streams also take files that are much older than those read before


def write_attempt(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    path = f"{table}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_attempts(spark: SparkSession, table: str) -> list[str]:
    fs, base = _hadoop(spark, table)
    if not fs.exists(base):
        return []
    out = []
    for b in fs.listStatus(base):
        if not b.isDirectory() or not b.getPath().getName().startswith("batch="):
            continue
        for a in fs.listStatus(b.getPath()):
            marker = spark._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")
            if a.isDirectory() and fs.exists(marker):
                out.append(a.getPath().toString())
    return sorted(out)


def read_table(spark: SparkSession, table: str, schema: str, key: list[str] | None = None,
               latest_by: str | None = None, where: Column | None = None) -> DataFrame:
    """Rows of all complete attempts; one row per ``key`` (the one with the largest ``latest_by``).

    ``where`` picks rows before that, so that a condition on partitions spares reading the others.
    """
    paths = complete_attempts(spark, table)
    if not paths:
        return spark.createDataFrame([], schema)
    # attempt folders are partition directories of the table root
    full = f"{schema}, batch long, attempt string"
    rows = spark.read.schema(full).option("basePath", table).parquet(*paths)
    rows = rows.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])
    if where is not None:
        rows = rows.filter(where)
    if not key:
        return rows
    if latest_by:
        cols = [c for c in rows.columns if c not in key]
        best = rows.groupBy(*key).agg(F.max(F.struct(latest_by, *[c for c in cols if c != latest_by])).alias("_r"))
        return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    return rows.dropDuplicates(key)
