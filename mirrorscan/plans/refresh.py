"""Keep stored verdicts in step with an index that changes, without screening every upload again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.plans.catalog import upload_catalog
from mirrorscan.plans.maintenance import compare_versions, write_revised_index
from mirrorscan.plans.search import nearest_image
from mirrorscan.sources import store

HASH_SIZE = 32
RADIUS = 10
BEST = ["distance", "fp", "image_id"]  # what ranks the matches of an upload


def first_matches(uploads: DataFrame, index: DataFrame) -> DataFrame:
    """(upload_id, distance, fp, image_id) of each upload's first match; uploads without one are left out."""
    return nearest_image(uploads, index.select("image_id", "fp", "words"), "upload_id", "image_id", RADIUS, HASH_SIZE, BEST)


def refreshed(verdicts: DataFrame, uploads: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The first matches in ``new``, given those in ``old``.

    Only uploads whose matched image is gone or shows another picture are searched for in the whole index. All others
    keep their match, unless an image that is new or was replaced is a better one.
    """
    changes = compare_versions(old, new).checkpoint()
    lost = verdicts.join(changes.filter("old_fp is not null").select("image_id"), "image_id", "left_semi").select("upload_id").checkpoint()
    searched = first_matches(uploads.join(lost, "upload_id", "left_semi"), new)
    arrived = new.join(changes.filter("new_fp is not null").select("image_id"), "image_id", "left_semi")
    better = first_matches(uploads.join(lost, "upload_id", "left_anti"), arrived)
    kept = verdicts.join(lost, "upload_id", "left_anti")
    best = kept.select("upload_id", *BEST).union(better.select("upload_id", *BEST)).groupBy("upload_id").agg(F.min(F.struct(*BEST)).alias("m"))
    return best.select("upload_id", "m.*").union(searched.select("upload_id", *BEST))


def changed_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Uploads whose match is another one, or another distance away, than before."""
    before, after = (v.select("upload_id", F.col("image_id").alias(f"{name}_image_id"), F.col("distance").alias(f"{name}_distance"))
                     for v, name in ((old, "old"), (new, "new")))
    change = F.when(F.col("old_image_id").isNull(), "found").when(F.col("new_image_id").isNull(), "lost").otherwise("changed")
    same = F.col("old_image_id").eqNullSafe(F.col("new_image_id")) & F.col("old_distance").eqNullSafe(F.col("new_distance"))
    return before.join(after, "upload_id", "full_outer").filter(~same).select(
        "upload_id", change.alias("change"), "old_image_id", "old_distance", "new_image_id", "new_distance")


def refresh_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Bring the verdicts on the starting index up to date with the revised one, store them, and list what changed."""
    old, new = write_revised_index(spark, root)
    uploads = upload_catalog(spark, root).filter("valid").select("upload_id", F.col("fp32").alias("fp"), F.col("words32").alias("words"))

    def stored(verdicts: DataFrame) -> DataFrame:
        return store.read_version(spark, store.write_version(verdicts, "upload_verdicts", {"source": root, "radius": RADIUS}))

    before = stored(first_matches(uploads, old))
    return changed_verdicts(before, stored(refreshed(before, uploads, old, new)))
