"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Image rows are large, so Arrow batches into
# the decoding kernel are kept short; adaptive execution re-plans joins,
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # stream state (seen upload ids) lives on disk in RocksDB, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


ROWS_SENT = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_short(spark: SparkSession) -> None:
    """Send a Python worker no more rows at a time than recommended; a session that asks for fewer keeps its setting.

    Spark's default of 10,000 rows would have each worker hold thousands of pictures with all that is computed from them.
    """
    now, most = int(spark.conf.get(ROWS_SENT)), int(RECOMMENDED_CONF[ROWS_SENT])
    if not 0 < now <= most:
        spark.conf.set(ROWS_SENT, str(most))


def build_session(master: str | None = None, app: str = "mirrorscan", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
