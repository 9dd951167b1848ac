"""Keeping an index current from streams of registrations and takedown requests.

Registrations: each micro-batch fingerprints the new stored objects and
upserts them by image_id (a later batch wins); undecodable objects go to a
quarantine table. Takedowns: redelivered requests are dropped by stream
state; each micro-batch appends its requests, judged by owner alone. The
current index is the built index without the images of honoured requests, and
outcomes follow from the requests' dates, so neither depends on how requests
were batched, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators.decode import image_features
from mirrorscan.plans.index import hash_index_path
from mirrorscan.plans.maintenance import judge_takedowns, settle, stored_owners
from mirrorscan.sources import store
from mirrorscan.sources.tables import IMAGES, TAKEDOWN_REQUESTS, table_path
from mirrorscan.streaming import sink

REGISTERED = "image_id long, owner_id long, registered_at timestamp, fp string, seq long"
QUARANTINED = "image_id long, bucket string, object_key string, reason string, seq long"
JUDGED = "request_id long, image_id long, requester_id long, requested_at timestamp, judgement string"


def _stream(spark: SparkSession, schema, source: str, glob: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema).option("maxFileAge", sink.ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class Registrations:
    """Upsert stream from stored objects into a size-32 fingerprint index."""

    def __init__(self, spark: SparkSession, source: str, glob: str | None = None, name: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source, self.glob, self.max_files = source, glob, max_files_per_trigger
        key = name or store.source_key(spark, [source], {"glob": glob})
        self.root = f"{store.work_root(spark)}/streams/registrations/{key}"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("image_id", "bucket", "object_key", "owner_id", "registered_at", "content")
        feats = image_features(rows, ("reason", "fp32")).dropDuplicates(["image_id"])
        feats = feats.withColumn("seq", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        sink.write_attempt(feats.filter(F.col("reason").isNull())
                           .select("image_id", "owner_id", "registered_at", F.col("fp32").alias("fp"), "seq"),
                           f"{self.root}/index", batch_id)
        sink.write_attempt(feats.filter(F.col("reason").isNotNull())
                           .select("image_id", "bucket", "object_key", "reason", "seq"),
                           f"{self.root}/quarantine", batch_id)

    def run(self) -> None:
        _run(_stream(self.spark, IMAGES, self.source, self.glob, self.max_files), self._batch,
             f"{self.root}/checkpoint")

    def index(self) -> DataFrame:
        return sink.read_table(self.spark, f"{self.root}/index", REGISTERED, key=["image_id"], latest_by="seq")


def stream_index_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Run (or resume) the registration stream over the stored objects; return the index."""
    r = Registrations(spark, f"{root}/images[.]parquet",
                      name=store.continued_key(spark, table_path(root, "images")))
    r.run()
    return r.index().select("image_id", "owner_id", "registered_at", "fp")


class Takedowns:
    """Takedown stream against a built index; ``images`` has the owner of every stored image."""

    def __init__(self, spark: SparkSession, source: str, index_path: str, images: DataFrame,
                 name: str | None = None, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.max_files = spark, source, max_files_per_trigger
        self.index_path, self.images = index_path, images
        key = name or store.source_key(spark, [source], {"index": index_path})
        self.root = f"{store.work_root(spark)}/streams/judged_takedowns/{key}"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        sink.write_attempt(judge_takedowns(batch, self.images), f"{self.root}/judged", batch_id)

    def run(self) -> None:
        # a request seen in any earlier batch is dropped by state kept in the
        # checkpoint, so a batch never rereads the requests judged so far
        requests = _stream(self.spark, TAKEDOWN_REQUESTS, self.source, None, self.max_files)
        _run(requests.dropDuplicates(["request_id"]), self._batch, f"{self.root}/checkpoint")

    def _judged(self) -> DataFrame:
        return sink.read_table(self.spark, f"{self.root}/judged", JUDGED, key=["request_id"])

    def index(self) -> DataFrame:
        gone = self._judged().filter("judgement = 'honoured'").select("image_id")
        return store.read_version(self.spark, self.index_path).join(gone, "image_id", "left_anti")

    def outcomes(self) -> DataFrame:
        return settle(self._judged(), "image_id", "request_id").select("request_id", "image_id", "requester_id", "outcome")


def stream_takedowns(spark: SparkSession, root: str) -> DataFrame:
    """Run (or resume) the takedown stream against the built index; return the current index."""
    index_path = hash_index_path(spark, root)
    t = Takedowns(spark, f"{root}/takedown_requests[.]parquet", index_path, stored_owners(spark, root),
                  name=store.continued_key(spark, table_path(root, "takedown_requests"), {"index": index_path}))
    t.run()
    return t.index().select("image_id", "owner_id", "fp")
