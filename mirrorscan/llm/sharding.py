"""Shards of bounded size by extendible hashing.

Rows are told apart by the bits of a hash of their key. The directory starts as one bucket; a bucket over the
byte limit, and only such a bucket, is split on the next bit, until each fits. Spark adds up sizes for sixteen
bits at a time: those sums, at most 65,536 for a bucket, decide all its splits on these bits, and only rows
whose bucket is still too large are looked at again. After the key's 64 bits follow those of a hash of the row's
number, so rows that share one key, however many, are split as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorscan.sources.store import work_root

LEVEL_BITS = 16


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """Per row: its ``key``, ``n_bytes``, and the ``shard`` it belongs to, named by the hash bits its rows share.

    The rows of a shard have at most ``limit`` bytes by ``size`` (null counts as 0); a row above the limit
    is a shard of its own. An only shard is named by the empty string. Rows with a null key are hashed as equal keys.
    """
    work_root(rows.sparkSession)
    slim = (rows.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"))
            .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    bits = F.concat(_bits(F.xxhash64("key")), _bits(F.xxhash64("key", "number")))
    left, done, depth = slim, [], 0
    while True:
        cells = (left.withColumn("cell", F.substring(bits, 1, depth + LEVEL_BITS)).groupBy("cell")
                 .agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")))
        paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + LEVEL_BITS)))).withColumn(
            "bucket", F.expr("substring(cell, 1, depth)"))
        fitting = (paths.groupBy("bucket", "depth").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n"))
                   .filter((F.col("n_bytes") <= limit) | (F.col("n") == 1)).select("bucket", "depth"))
        # the directory: each cell's shallowest bucket that fits
        directory = (paths.select("cell", "bucket").join(fitting, "bucket")
                     .groupBy("cell").agg(F.min("depth").alias("depth")))
        placed = (left.withColumn("cell", F.substring(bits, 1, depth + LEVEL_BITS)).join(directory, "cell", "left")
                  .withColumn("shard", F.expr("substring(cell, 1, depth)")).drop("cell", "depth").checkpoint())
        done.append(placed.filter(F.col("shard").isNotNull()))
        left = placed.filter(F.col("shard").isNull()).drop("shard")
        if left.isEmpty():
            break
        depth += LEVEL_BITS
    return reduce(DataFrame.unionByName, done).select(F.col("key").alias(key), "n_bytes", "shard")
