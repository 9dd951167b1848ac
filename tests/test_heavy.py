import pytest
from pyspark.sql import functions as F

from mirrorscan.operators.heavy import SLOTS, drop_repeats, rows_of


@pytest.fixture(scope="module")
def rows(spark):
    """Keys 0 to 4,999, every seventh twice, and null three times; the content tells the key."""
    once = spark.range(5000).select(F.col("id").alias("key"))
    nulls = spark.range(3).select(F.lit(None).cast("long").alias("key"))
    return (once.union(once.filter("key % 7 = 0")).union(nulls)
            .withColumn("content", F.coalesce(F.col("key").cast("string"), F.lit("-")).cast("binary")))


@pytest.mark.parametrize("slots", [SLOTS, 100_000, 64, 1])
def test_one_row_stays_for_each_key_however_many_share_a_slot(rows, slots):
    got = sorted(bytes(r.content).decode() for r in drop_repeats(rows, "key", slots).collect())
    assert got == sorted(["-", *map(str, range(5000))])


@pytest.mark.parametrize("slots", [SLOTS, 64])
def test_rows_of_listed_keys(spark, rows, slots):
    ids = spark.createDataFrame([(7,), (8,), (8,), (4999,), (6000,), (None,)], "key long")
    assert sorted(r.key for r in rows_of(rows, ids, "key", slots).collect()) == [7, 7, 8, 4999]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "key long, content binary")
    assert drop_repeats(empty, "key").count() == 0
    assert rows_of(empty, empty, "key").count() == 0
