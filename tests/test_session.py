import pyarrow as pa

from mirrorscan.session import ROWS_SENT
from mirrorscan.sources.tables import SCHEMAS, read_table


def largest_batch(rows):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

    return rows.mapInArrow(count, "n long").agg({"n": "max"}).first()[0]


def test_workers_get_few_rows_at_a_time_unless_the_session_asks_for_fewer(spark, tmp_path):
    spark.createDataFrame([(i,) + (None,) * 8 for i in range(3000)], SCHEMAS["images"]).coalesce(1).write.parquet(f"{tmp_path}/images.parquet")
    before = spark.conf.get(ROWS_SENT)
    try:
        for asked, sent in (("10000", 512), ("0", 512), ("100", 100)):
            spark.conf.set(ROWS_SENT, asked)
            assert largest_batch(read_table(spark, str(tmp_path), "images")) == sent
    finally:
        spark.conf.set(ROWS_SENT, before)
