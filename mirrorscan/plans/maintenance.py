"""Changing the index: takedowns, account removals and appends.

Each change writes a new index version next to the built one; earlier
versions stay readable. Judged requests are appended to audit tables keyed by
request or removal id, so replaying a batch of requests changes nothing, and a
late request takes its place by date among those already judged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators import index as ix
from mirrorscan.plans.catalog import catalog, image_catalog
from mirrorscan.plans.index import hash_index_path, load_index, read_manifest
from mirrorscan.sources import store
from mirrorscan.sources.objects import ObjectFolder
from mirrorscan.sources.tables import read_table

APPEND_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)  # registrations before it form the starting index


def _index_family(spark: SparkSession, root: str) -> str:
    """Table name of the index built from these tables."""
    return "hash_index/" + hash_index_path(spark, root).rstrip("/").split("/")[-2]


def append_audit(spark: SparkSession, judged: DataFrame, name: str, key: str) -> DataFrame:
    """Append rows whose ``key`` is not yet in the audit table ``name``; return the whole table."""
    versions = store.complete_versions(spark, name, tag="audit")
    if versions:
        seen = spark.read.parquet(*[f"{v}/data" for v in versions]).select(key)
        fresh = judged.join(seen, key, "left_anti")
    else:
        fresh = judged
    store.write_version(fresh, name, {"key": key}, tag="audit")
    versions = store.complete_versions(spark, name, tag="audit")
    return spark.read.parquet(*[f"{v}/data" for v in versions])


# --- takedowns --------------------------------------------------------------

def _distinct_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "takedown_requests").dropDuplicates(["request_id"])


def judge_takedowns(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Whether each request names a stored image and comes from its owner.

    ``judgement`` is 'unknown_image', 'not_owner' or 'honoured'. It depends on no other request, so requests can
    be judged in any order and batches.
    """
    owners = images.select("image_id", F.col("owner_id").alias("_owner"), F.lit(True).alias("_stored"))
    judgement = (F.when(F.col("_stored").isNull(), "unknown_image")
                 .when(F.col("_owner") == F.col("requester_id"), "honoured").otherwise("not_owner"))
    return requests.join(owners, "image_id", "left").select(
        "request_id", "image_id", "requester_id", "requested_at", judgement.alias("judgement"))


def settle(judged: DataFrame, target: str, key: str) -> DataFrame:
    """Add ``outcome``: the first honoured request on a ``target`` removes it, later ones find it already removed.

    Requests are taken in order of (requested_at, ``key``), however late they arrived.
    """
    first = (judged.filter("judgement = 'honoured'").groupBy(target)
             .agg(F.min(F.struct("requested_at", key)).alias("_first")).select(target, F.col(f"_first.{key}").alias("_first")))
    outcome = (F.when(F.col("judgement") != "honoured", F.col("judgement"))
               .when(F.col(key) == F.col("_first"), "removed").otherwise("already_removed"))
    return judged.join(first, target, "left").withColumn("outcome", outcome).drop("_first")


def stored_owners(spark: SparkSession, root: str) -> DataFrame:
    """The owner of every stored image, listed or not."""
    return read_table(spark, root, "images").select("image_id", "owner_id").dropDuplicates(["image_id"])


def takedown_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per distinct takedown request; the judged requests are appended to the audit table."""
    judged = judge_takedowns(_distinct_requests(spark, root), stored_owners(spark, root))
    audit = append_audit(spark, judged, _index_family(spark, root).replace("hash_index", "judged_takedowns"), "request_id")
    return settle(audit, "image_id", "request_id").select("request_id", "image_id", "requester_id", "outcome")


def remove_taken_down(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Index rows left after honouring owners' requests; n_same recounted."""
    honoured = requests.select("image_id", F.col("requester_id").alias("owner_id")).distinct()
    kept = index.join(honoured, ["image_id", "owner_id"], "left_anti").drop("n_same")
    return ix.with_same_count(kept)


def apply_takedowns(spark: SparkSession, root: str, files: ObjectFolder | None = None) -> DataFrame:
    """Remove images whose owner asked, as a new index version; outcomes go to the audit table.

    The removed images are listed in a table of their own; if ``files`` holds their pictures, those are deleted.
    """
    index, params = load_index(spark, root)
    requests = _distinct_requests(spark, root)
    after = remove_taken_down(index, requests)
    path = store.write_version(after, _index_family(spark, root), {**params, "change": "takedowns"},
                               tag="takedowns")
    takedown_outcomes(spark, root)
    removed = index.join(store.read_version(spark, path).select("image_id"), "image_id", "left_anti")
    store.write_version(removed.select("image_id", "bucket", "object_key"),
                        _index_family(spark, root).replace("hash_index", "object_deletions"),
                        {"index": path}, tag="takedowns")
    if files:
        files.delete(removed)
    return store.read_version(spark, path).select("image_id", "owner_id", "fp", "n_same")


# --- account removals -------------------------------------------------------

def judge_removals(removals: DataFrame, accounts: DataFrame, images: DataFrame) -> DataFrame:
    """Whether each removal comes from an administrator and names a member, and how many images that member has."""
    admins = accounts.filter(F.col("role") == "admin").select(F.col("account_id").alias("requested_by"),
                                                              F.lit(True).alias("_by_admin"))
    targets = accounts.select("account_id", F.col("role").alias("_role"))
    owned = images.filter(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("account_id")).agg(
        F.countDistinct("image_id").alias("n_owned"))
    judgement = (F.when(F.col("_by_admin").isNull(), "not_authorized")
                 .when(F.col("_role").isNull(), "unknown_account")
                 .when(F.col("_role") == "admin", "protected").otherwise("honoured"))
    return (removals.join(admins, "requested_by", "left").join(targets, "account_id", "left")
            .join(owned, "account_id", "left")
            .select("removal_id", "account_id", "requested_at", judgement.alias("judgement"), "n_owned"))


def account_removal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per administrator removal; the judged removals are appended to the audit table."""
    judged = judge_removals(read_table(spark, root, "account_removals"), read_table(spark, root, "accounts"),
                            stored_owners(spark, root))
    audit = append_audit(spark, judged, _index_family(spark, root).replace("hash_index", "judged_removals"), "removal_id")
    n_images = F.when(F.col("outcome") == "removed", F.coalesce("n_owned", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return settle(audit, "account_id", "removal_id").select("removal_id", "account_id", "outcome", n_images.alias("n_images"))


def remove_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Delete honoured accounts and their images from the index; never an administrator."""
    index, params = load_index(spark, root)
    accounts = read_table(spark, root, "accounts")
    outcomes = account_removal_outcomes(spark, root)
    removed = outcomes.filter(F.col("outcome") == "removed").select("account_id").distinct()
    store.write_version(accounts.join(removed, "account_id", "left_anti"),
                        _index_family(spark, root).replace("hash_index", "accounts"), {"change": "removals"},
                        tag="removals")
    kept = index.join(removed.withColumnRenamed("account_id", "owner_id"), "owner_id", "left_anti")
    path = store.write_version(ix.with_same_count(kept.drop("n_same")), _index_family(spark, root),
                               {**params, "change": "account removals"}, tag="removals")
    return store.read_version(spark, path).select("image_id", "owner_id", "fp")


# --- appends ----------------------------------------------------------------

def upsert_images(index: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into ``index`` by image_id (new rows win); n_same recounted.

    Rows already in the index keep their stored fingerprint.
    """
    cols = [c for c in index.columns if c != "n_same"]
    kept = index.select(*cols).join(new_rows.select("image_id"), "image_id", "left_anti")
    merged = kept.unionByName(new_rows.select(*cols))
    return ix.with_same_count(merged)


def _registered_before(cutoff: datetime):
    return F.col("registered_at").isNull() | (F.col("registered_at") < F.lit(cutoff))


def _write_starting_index(spark: SparkSession, root: str, corpus: DataFrame) -> str:
    """The index of the images registered before the cutoff, as a version of its own."""
    base = ix.with_same_count(corpus.filter(_registered_before(APPEND_CUTOFF)))
    return store.write_version(base, _index_family(spark, root), {"hash_size": 32, "radius": 10, "cutoff": str(APPEND_CUTOFF)},
                               tag="base")


def append_to_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the index of images registered before the cutoff, then upsert the later ones."""
    corpus = ix.listed_corpus(image_catalog(spark, root), read_manifest(spark, root), 32)
    base_path = _write_starting_index(spark, root, corpus)
    stored = store.read_version(spark, base_path)
    new_rows = corpus.filter(~_registered_before(APPEND_CUTOFF))
    merged = upsert_images(stored, new_rows)
    path = store.write_version(merged, _index_family(spark, root), {"hash_size": 32, "radius": 10, "parent": base_path},
                               tag="append")
    return store.read_version(spark, path).select("image_id", "fp", "n_same")


# --- versions ---------------------------------------------------------------

def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """(image_id, change, old_fp, new_fp) for every image that was added or removed or has another fingerprint."""
    both = (old.select("image_id", F.col("fp").alias("old_fp"))
            .join(new.select("image_id", F.col("fp").alias("new_fp")), "image_id", "full_outer"))
    change = F.when(F.col("old_fp").isNull(), "added").when(F.col("new_fp").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old_fp").eqNullSafe(F.col("new_fp"))).select("image_id", change.alias("change"), "old_fp", "new_fp")


def with_revisions(images: DataFrame, revisions: DataFrame) -> DataFrame:
    """The image catalog with each image's latest revision in place of its own picture, even if that one is missing or damaged."""
    features = ["valid", "fp32", "words32"]
    latest = revisions.groupBy("image_id").agg(F.max(F.struct("replaced_at", "revision_id", *features)).alias("_new"))
    picked = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in features}
    return images.join(latest, "image_id", "left").withColumns(picked).drop("_new")


def write_revised_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The starting index, and the one after later registrations, replaced files and takedowns, both as new versions."""
    images, listing = image_catalog(spark, root), read_manifest(spark, root)
    old = _write_starting_index(spark, root, ix.listed_corpus(images, listing, 32))
    revisions = catalog(spark, root, "image_revisions", ["revision_id", "image_id", "replaced_at", "content"], "revision_id")
    index = ix.with_same_count(ix.listed_corpus(with_revisions(images, revisions), listing, 32))
    new = store.write_version(remove_taken_down(index, _distinct_requests(spark, root)), _index_family(spark, root),
                              {"hash_size": 32, "radius": 10, "parent": old}, tag="revised")
    return store.read_version(spark, old), store.read_version(spark, new)


def index_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What replaced files, takedowns and later registrations changed since the starting index; writes both versions."""
    return compare_versions(*write_revised_index(spark, root))


# --- stored files -----------------------------------------------------------

def removed_images(spark: SparkSession, root: str) -> DataFrame:
    """Ids of stored images that their owner took down, or whose owner's account an administrator removed."""
    taken_down = takedown_outcomes(spark, root).filter("outcome = 'removed'").select("image_id")
    accounts = account_removal_outcomes(spark, root).filter("outcome = 'removed'").select(F.col("account_id").alias("owner_id"))
    return stored_owners(spark, root).join(accounts, "owner_id", "left_semi").select("image_id").union(taken_down).distinct()


def purge_removed_files(spark: SparkSession, root: str, files: ObjectFolder) -> DataFrame:
    """Delete the picture files of removed images; one row per file that was there, saying whether it is gone.

    A file belongs to one image, so equal pictures of other images stay. After a stop half-way, another run deletes the
    rest.
    """
    before = files.files()
    files.delete(before.join(removed_images(spark, root), "image_id", "left_semi"))
    left = files.files().select("image_id", F.lit(False).alias("deleted"))
    return (before.join(left, "image_id", "left").join(stored_owners(spark, root), "image_id", "left")
            .select("image_id", "owner_id", F.col("size").alias("byte_length"), F.coalesce("deleted", F.lit(True)).alias("deleted")))
