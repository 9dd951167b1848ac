"""What holds at a point in time, looked up among very many periods.

A period is cut into blocks of time whose lengths are powers of two microseconds and whose starts are multiples of
their lengths: at most two for each length. A point lies in one block of each length. So an equi-join finds the periods
that hold at a point, and as only the smallest value is kept for each block, thousands of periods that hold at the same
time never meet a point one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = 60  # the largest block spans all times, 2 ** 60 microseconds around 1970
_ZERO = 1 << (LENGTHS - 1)


def _shift(name: str, value: Column, by: Column) -> Column:
    return F.call_function(name, value, by)


def _blocks(start: Column, end: Column) -> Column:
    """The blocks of a period as an array of (length, number)."""
    def of_length(length: Column) -> Column:
        low = _shift("shiftright", start + _shift("shiftleft", F.lit(1).cast("long"), length) - 1, length)
        high = _shift("shiftright", end, length)
        return F.array(*[F.when((low < high) & (edge % 2 == 1), F.struct(length.alias("length"), number.alias("number")))
                         for edge, number in ((low, low), (high, high - 1))])
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LENGTHS)), of_length)))


def in_blocks(periods: DataFrame, key: str, value: Column) -> DataFrame:
    """(key, length, number, value): the smallest ``value`` of a key's periods for each block of time.

    ``periods`` has valid_from, inclusive, and valid_to, exclusive; null bounds are open.
    """
    start = F.coalesce(F.unix_micros("valid_from") + _ZERO, F.lit(0))
    end = F.coalesce(F.unix_micros("valid_to") + _ZERO, F.lit(1 << LENGTHS))
    cut = periods.select(key, value.alias("value"), F.explode(_blocks(start, end)).alias("block"))
    return smallest(cut.select(key, "block.length", "block.number", "value"), key)


def smallest(blocks: DataFrame, key: str) -> DataFrame:
    """The smallest value for each key and block."""
    return blocks.groupBy(key, "length", "number").agg(F.min("value").alias("value"))


def value_at(points: DataFrame, blocks: DataFrame, point: str, key: str, at: str) -> DataFrame:
    """(point, value): the smallest value that holds for the point's key at its time; points without one are left out."""
    micros = F.unix_micros(at) + _ZERO
    asked = points.select(point, key, micros.alias("_at"), F.explode(F.sequence(F.lit(0), F.lit(LENGTHS))).alias("length"))
    asked = asked.select(point, key, "length", _shift("shiftright", F.col("_at"), F.col("length")).alias("number"))
    # each point is 61 rows here, more than Spark expects: a sort-merge join sends neither side whole
    return asked.hint("merge").join(blocks, [key, "length", "number"]).groupBy(point).agg(F.min("value").alias("value"))
