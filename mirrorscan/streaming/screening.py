"""Screening uploads as they arrive.

``readStream`` picks up upload files in arrival order and drops redelivered
uploads with a stateful ``dropDuplicates`` on upload_id; each micro-batch
decodes and fingerprints the new ones, searches them against the fixed index
and writes one verdict per upload. A daily summary per event day is updated
for the days a batch touched, late arrivals included.

Progress lives in the stream checkpoint, and output goes through the
replay-safe sink, so a stop and restart at any point ends with exactly one
verdict per upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.decode import image_features
from mirrorscan.plans.index import hash_index_path
from mirrorscan.plans.search import nearest_image
from mirrorscan.sources import store
from mirrorscan.sources.tables import UPLOADS, table_path
from mirrorscan.streaming import sink

VERDICTS = ("upload_id long, account_id long, valid boolean, found boolean, image_id long, "
            "object_key string, distance int, uploaded_at timestamp, received_at timestamp, upload_day date")
DAILY = "upload_day date, n_uploads long, n_valid long, n_found long, n_anonymous long"


def screen(uploads: DataFrame, index: DataFrame, hash_size: int, radius: int) -> DataFrame:
    """Verdict per distinct upload: the rank-1 index match within the radius, or not found."""
    fp_col, words_col = ("fp32", "words32") if hash_size == 32 else ("fp8", "words8")
    feats = image_features(uploads.select("upload_id", "account_id", "uploaded_at", "received_at", "content"),
                           ("valid", fp_col, words_col)).checkpoint()  # used three times, decoded once
    queries = feats.filter("valid").select("upload_id", F.col(fp_col).alias("fp"), F.col(words_col).alias("words"))
    best = nearest_image(queries, index.select("image_id", "fp", "words"), "upload_id", "image_id", radius, hash_size,
                         ["distance", "fp", "image_id"])
    best = best.join(index.select("image_id", "object_key"), "image_id")
    out = feats.select("upload_id", "account_id", "valid", "uploaded_at", "received_at").join(
        best, "upload_id", "left")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86400).cast("int"))
    return out.select("upload_id", "account_id", "valid", F.col("image_id").isNotNull().alias("found"),
                      "image_id", "object_key", F.col("distance").cast("int"), "uploaded_at", "received_at",
                      utc_day.alias("upload_day"))


def daily_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("upload_day").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("found"), 1)).alias("n_found"),
        F.count(F.when(F.col("account_id").isNull(), 1)).alias("n_anonymous"))


class Screening:
    """One screening stream: its source, index, checkpoint and output tables."""

    def __init__(self, spark: SparkSession, source: str, index_path: str, glob: str | None = None,
                 name: str | None = None, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.glob = glob
        self.index_path = index_path
        params = store.read_params(spark, index_path)
        self.hash_size = int(params["hash_size"])
        self.radius = int(params["radius"])
        key = name or store.source_key(spark, [source], {"index": index_path, "glob": glob})
        self.root = f"{store.work_root(spark)}/streams/screening/{key}"
        self.verdicts = f"{self.root}/verdicts"
        self.max_files = max_files_per_trigger

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = store.read_version(spark, self.index_path)
        attempt = sink.write_attempt(screen(batch, index, self.hash_size, self.radius), self.verdicts, batch_id,
                                     partition_by=["upload_day"])
        touched = [r["upload_day"] for r in
                   spark.read.schema(VERDICTS).parquet(attempt).select("upload_day").distinct().collect()]
        self._update_daily(spark, touched)

    def _daily_table(self) -> str:
        return "streams/" + self.root.split("/streams/", 1)[1] + "/daily"

    def _update_daily(self, spark: SparkSession, days: list) -> None:
        """Recount the event days this batch touched; keep every other day's row as it is.

        The verdict table is partitioned by event day, so the recount reads
        only those days, however late the uploads arrived.
        """
        if not days:
            return
        table = self._daily_table()
        latest = store.latest_version(spark, table, tag="daily")
        touched = sink.read_table(spark, self.verdicts, VERDICTS, key=["upload_id"], where=F.col("upload_day").isin(days))
        counts = daily_counts(touched)
        if latest is not None:
            old = store.read_version(spark, latest).filter(~F.col("upload_day").isin(days))
            counts = old.unionByName(counts)
        store.write_version(counts, table, {"stream": self.root}, tag="daily")

    def run(self) -> None:
        reader = self.spark.readStream.schema(UPLOADS).option("maxFileAge", sink.ANY_AGE)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # uploads seen before, in this batch or any earlier one, are dropped by
        # the stream's own state (kept in the checkpoint), so a batch never
        # rereads the verdicts written so far
        stream = reader.parquet(self.source).dropDuplicates(["upload_id"])
        query = (stream.writeStream.foreachBatch(self._batch)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def final_verdicts(self) -> DataFrame:
        return sink.read_table(self.spark, self.verdicts, VERDICTS, key=["upload_id"])

    def daily(self) -> DataFrame:
        table = self._daily_table()
        latest = store.latest_version(self.spark, table, tag="daily")
        if latest is None:
            return self.spark.createDataFrame([], DAILY)
        return store.read_version(self.spark, latest)


def screening_for(spark: SparkSession, root: str) -> Screening:
    """The screening stream of a registry's upload table against its built index."""
    return Screening(spark, f"{root}/uploads[.]parquet", hash_index_path(spark, root),
                     name=store.continued_key(spark, table_path(root, "uploads"), {"index": hash_index_path(spark, root)}))


def screen_upload_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run (or resume) the screening stream; return one final verdict per upload."""
    s = screening_for(spark, root)
    s.run()
    return s.final_verdicts().select("upload_id", "account_id", "valid", "found", "image_id", "object_key",
                                     "distance")


def daily_screening_summary(spark: SparkSession, root: str) -> DataFrame:
    """Screened uploads per event day, kept current by the screening stream."""
    s = screening_for(spark, root)
    s.run()
    return s.daily().select("upload_day", "n_uploads", "n_valid", "n_found", "n_anonymous")
