"""Which fingerprint stood for which image at what time, and what that says about uploads.

The index tells what is protected now. Disputes ask what was protected when a picture arrived, so the history is
rebuilt from registrations, replaced files, takedowns and account removals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words
from mirrorscan.operators.matching import hamming_join
from mirrorscan.operators.periods import in_blocks, smallest, value_at
from mirrorscan.plans.catalog import catalog, image_catalog, upload_feed
from mirrorscan.plans.maintenance import judge_removals, judge_takedowns, settle, stored_owners
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table

HASH_SIZE = 32
RADIUS = 10


def fingerprint_periods(images: DataFrame, revisions: DataFrame, departures: DataFrame) -> DataFrame:
    """(image_id, fp, words, valid_from, valid_to): the longest periods in which an image has one fingerprint.

    ``images`` has (image_id, registered_at, fp, words), ``revisions`` (revision_id, image_id, replaced_at, fp, words) and
    ``departures`` (image_id, left_at). An unreadable file has a null ``fp`` and interrupts its image's periods. Null
    times of registration lie before all others. ``valid_from`` is inclusive, ``valid_to`` exclusive; nulls are open.
    """
    own = images.select("image_id", F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("revision_id"), "fp", "words")
    files = own.unionByName(revisions.join(images.select("image_id"), "image_id", "left_semi")
                            .select("image_id", F.col("replaced_at").alias("at"), "revision_id", "fp", "words"))
    left = departures.groupBy("image_id").agg(F.min("left_at").alias("left_at"))
    bounds = images.select("image_id", "registered_at").join(left, "image_id", "left")
    in_order = Window.partitionBy("image_id").orderBy(F.col("at").asc_nulls_first(), F.col("revision_id").asc_nulls_first())
    # greatest and least pass over nulls, which are open bounds here
    shown = (files.withColumn("next", F.lead("at").over(in_order)).join(bounds, "image_id")
             .withColumn("valid_from", F.greatest("at", "registered_at")).withColumn("end", F.least("next", "left_at"))
             .filter("valid_from is null or end is null or valid_from < end"))
    by_start = Window.partitionBy("image_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = F.lag(F.lit(True)).over(by_start).isNull() | ~F.col("fp").eqNullSafe(F.lag("fp").over(by_start))
    return (shown.withColumn("changed", changed).filter("changed")
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(by_start), "left_at")).filter("fp is not null")
            .select("image_id", "fp", "words", "valid_from", "valid_to"))


def _departures(spark: SparkSession, root: str) -> DataFrame:
    """When images left for good: taken down for their owner, or removed with their owner's account."""
    owners = stored_owners(spark, root)
    requests = read_table(spark, root, "takedown_requests").dropDuplicates(["request_id"])
    taken_down = settle(judge_takedowns(requests, owners), "image_id", "request_id").filter("outcome = 'removed'")
    removals = judge_removals(read_table(spark, root, "account_removals"), read_table(spark, root, "accounts"), owners)
    closed = settle(removals, "account_id", "removal_id").filter("outcome = 'removed'").withColumnRenamed("account_id", "owner_id")
    return (taken_down.select("image_id", F.col("requested_at").alias("left_at"))
            .union(owners.join(closed, "owner_id").select("image_id", "requested_at")))


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The history table, written as a new version."""
    names = {"fp32": "fp", "words32": "words"}
    revisions = catalog(spark, root, "image_revisions", ["revision_id", "image_id", "replaced_at", "content"], "revision_id")
    periods = fingerprint_periods(image_catalog(spark, root).withColumnsRenamed(names), revisions.withColumnsRenamed(names),
                                  _departures(spark, root))
    return store.read_version(spark, store.write_version(periods, "index_history", {"source": root, "hash_size": HASH_SIZE}))


def index_history(spark: SparkSession, root: str) -> DataFrame:
    """Each stored image's fingerprints, and from when to when each stood for it."""
    return _history(spark, root).select("image_id", "fp", "valid_from", "valid_to")


def match_at_arrival(uploads: DataFrame, periods: DataFrame, radius: int = RADIUS, hash_size: int = HASH_SIZE) -> DataFrame:
    """(upload_id, image_id, distance, valid_from, valid_to): the nearest image that was protected when an upload arrived.

    ``uploads`` has (upload_id, received_at, fp, words), with a null ``fp`` for unreadable files. Later registrations,
    replacements and removals change no match, apart from the end of its period. Uploads without a match have nulls.
    """
    asked, held = (side.filter("fp is not null").groupBy("fp").agg(F.first("words").alias("words")) for side in (uploads, periods))
    near = hamming_join(asked, held, radius, n_words(hash_size))
    matched = periods.join(near.select(F.col("c_fp").alias("fp")).distinct(), "fp", "left_semi")
    # copies of a fingerprint are reduced to the first image of each block of time before they meet the uploads' fingerprints
    first = in_blocks(matched, "fp", F.struct("image_id", "valid_from", "valid_to"))
    match = F.struct("distance", "value.image_id", "value.valid_from", "value.valid_to")
    blocks = smallest(near.withColumnRenamed("c_fp", "fp").join(first, "fp")
                      .select(F.col("q_fp").alias("fp"), "length", "number", match.alias("value")), "fp")
    found = value_at(uploads.filter("fp is not null"), blocks, "upload_id", "fp", "received_at")
    return uploads.select("upload_id").join(found, "upload_id", "left").select(
        "upload_id", "value.image_id", "value.distance", "value.valid_from", "value.valid_to")


def verdicts_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Which image protected each upload's picture at the moment it arrived."""
    return match_at_arrival(upload_feed(spark, root).withColumnsRenamed({"fp32": "fp", "words32": "words"}), _history(spark, root))
