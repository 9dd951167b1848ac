"""Duplicate removal and lookups in tables whose rows carry file contents, without shuffling every row.

Ids are read alone first. A filter of at most ``SLOTS`` bits then tells each task which of its rows may matter, and
only those rows are shuffled. Ids that share a slot with a wanted one are shuffled too, and sorted out there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27  # bits of a filter; 16 MB are sent to each executor at most


def _flagged(rows: DataFrame, ids: DataFrame, key: str, slots: int) -> tuple[DataFrame, Column]:
    """``rows`` with the filter of ``ids`` beside them, and whether a row's slot is set."""
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    bits = ids.select(slot.alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    position = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    beside = rows.withColumn("_part", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_part", "left")
    return beside, F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))


def drop_repeats(rows: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """One row for each ``key``; of rows that repeat a key any one stays, and nulls count as one key.

    ``rows`` is read twice, so it should be a stored table. Columns named ``_part``, ``_slot`` or ``_bits`` are not allowed.
    """
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_slot")).filter("_slot > 1").select(key)
    beside, flag = _flagged(rows, repeated, key, slots)
    once = beside.filter(~flag).select(*rows.columns)
    return once.unionByName(beside.filter(flag).select(*rows.columns).dropDuplicates([key]))


def rows_of(rows: DataFrame, ids: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, repeated ones included."""
    beside, flag = _flagged(rows, ids, key, slots)
    return beside.filter(flag).select(*rows.columns).join(ids.select(key), key, "left_semi")
