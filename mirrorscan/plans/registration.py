"""Register uploads in order of arrival, so that each new picture protects itself against later copies.

Whether an upload is registered depends on the uploads before it: it must be far from every corpus image and from every
upload registered earlier, while copies protect nothing. Taken one by one that would be a loop over all uploads. Here
near pairs are found once by the banded range join, and decisions spread along them in parallel rounds: an upload that
no undecided earlier one is near to is registered, and all later uploads near it are copies. Only uploads linked to
others in a long chain of near pairs take more than a few rounds.

Uploads with equal fingerprints share their fate but for the first: whatever stands against the first, or the first
itself, stands against the others. So the rounds run over distinct fingerprints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words
from mirrorscan.operators.index import with_same_count
from mirrorscan.operators.matching import hamming_join
from mirrorscan.plans.catalog import upload_feed
from mirrorscan.plans.index import hash_index_path, load_index
from mirrorscan.sources import store


def first_of_near(nodes: DataFrame, before: DataFrame) -> DataFrame:
    """Take nodes in order and keep each one that isn't near a kept one; returns the kept ``fp``.

    ``before`` has (fp, earlier): pairs of nodes near each other, the second of which comes first.
    """
    kept = []
    nodes, before = nodes.select("fp").checkpoint(), before.select("fp", "earlier").checkpoint()
    while not nodes.isEmpty():
        free = nodes.join(before, "fp", "left_anti").checkpoint()
        kept.append(free)
        near = before.join(free.select(F.col("fp").alias("earlier")), "earlier", "left_semi").select("fp")
        nodes = nodes.join(free.union(near), "fp", "left_anti").checkpoint()
        left = nodes.select(F.col("fp").alias("earlier"))
        before = before.join(nodes, "fp", "left_semi").join(left, "earlier", "left_semi").select("fp", "earlier").checkpoint()
    out = nodes
    for part in kept:
        out = out.union(part)
    return out


def register_in_order(index: DataFrame, uploads: DataFrame, radius: int = 10, hash_size: int = 32) -> DataFrame:
    """One row per upload: upload_id, status, match_image_id, match_upload_id, distance.

    ``index`` has (image_id, upload_id, fp, words), where one of the ids is null: corpus images, and uploads registered
    before all of ``uploads``. ``uploads`` has (upload_id, received_at, valid, fp, words), one row per upload.
    """
    store.work_root(index.sparkSession)  # makes sure checkpoints have a folder
    words = n_words(hash_size)
    order = F.struct("received_at", "upload_id")
    firsts = uploads.filter("valid").groupBy("fp").agg(F.first("words").alias("words"), F.min(order).alias("first")).checkpoint()
    known = index.groupBy("fp").agg(F.first("words").alias("words"), F.min("image_id").alias("image"), F.min("upload_id").alias("upload"))
    match = F.struct("distance", F.col("image").isNull().alias("is_upload"), F.coalesce("image", "upload").alias("id"))
    against = (hamming_join(firsts, known, radius, words).join(known.select(F.col("fp").alias("c_fp"), "image", "upload"), "c_fp")
               .groupBy(F.col("q_fp").alias("fp")).agg(F.min(match).alias("known")).checkpoint())
    near = (hamming_join(firsts, firsts, radius, words)
            .join(firsts.select(F.col("fp").alias("c_fp"), F.col("first").alias("c_first")), "c_fp")
            .select(F.col("q_fp").alias("fp"), F.col("c_fp").alias("earlier"), "distance", "c_first").checkpoint())
    free = firsts.join(against, "fp", "left_anti")
    before = near.join(free.select("fp", "first"), "fp").filter("c_first < first").join(
        free.select(F.col("fp").alias("earlier")), "earlier", "left_semi")
    registered = first_of_near(free, before)
    # a copy may be nearer to a registered upload than to what made it a copy
    rivals = near.join(registered.select(F.col("fp").alias("earlier")), "earlier", "left_semi")
    found = (uploads.filter("valid").select("upload_id", "fp", order.alias("place")).join(rivals, "fp").filter("c_first < place")
             .groupBy("upload_id").agg(F.min(F.struct("distance", F.lit(True).alias("is_upload"), F.col("c_first.upload_id").alias("id"))).alias("rival")))
    judged = uploads.join(against, "fp", "left").join(found, "upload_id", "left").withColumn("match", F.least("known", "rival"))
    status = F.when(~F.col("valid"), "invalid").when(F.col("match").isNull(), "registered").otherwise("copy")
    return judged.select(
        "upload_id", status.alias("status"), F.when(~F.col("match.is_upload"), F.col("match.id")).alias("match_image_id"),
        F.when(F.col("match.is_upload"), F.col("match.id")).alias("match_upload_id"), F.col("match.distance").alias("distance"))


def with_registered(index: DataFrame, uploads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The index with the registered uploads added; what it held before stays as it is."""
    new = uploads.join(verdicts.filter("status = 'registered'").select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", F.col("account_id").alias("owner_id"), F.col("received_at").alias("registered_at"), "fp", "words")
    return with_same_count(index.drop("n_same").unionByName(new, allowMissingColumns=True))


def register_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Screen all uploads in order of arrival, and write the index with the new pictures among them as a new version."""
    index, params = load_index(spark, root)
    index = index.withColumn("upload_id", F.lit(None).cast("long"))
    uploads = upload_feed(spark, root).withColumnsRenamed({"fp32": "fp", "words32": "words"})
    family = hash_index_path(spark, root).rstrip("/").split("/")[-2]
    verdicts = store.read_version(spark, store.write_version(
        register_in_order(index, uploads, int(params["radius"]), int(params["hash_size"])), f"registrations/{family}", params))
    store.write_version(with_registered(index, uploads, verdicts), f"hash_index/{family}", params, tag="uploads")
    return verdicts
