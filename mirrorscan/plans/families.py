"""Near-duplicate families of the index and who registered each first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words
from mirrorscan.operators.graph import connected_components
from mirrorscan.operators.matching import hamming_join
from mirrorscan.plans.index import hash_index_path, load_index
from mirrorscan.sources import store


def fingerprint_near_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct indexed fingerprints within the index radius."""
    index, params = load_index(spark, root)
    fps = index.groupBy("fp").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"),
                                  F.min("image_id").alias("node"))
    pairs = hamming_join(fps, fps, int(params["radius"]), n_words(int(params["hash_size"])))
    pairs = pairs.filter(F.col("q_fp") < F.col("c_fp"))
    a = fps.select(F.col("fp").alias("q_fp"), F.col("n").alias("n_a"))
    b = fps.select(F.col("fp").alias("c_fp"), F.col("n").alias("n_b"))
    return pairs.join(a, "q_fp").join(b, "c_fp").select(
        F.col("q_fp").alias("fp_a"), F.col("c_fp").alias("fp_b"), "distance", "n_a", "n_b")


def _families(spark: SparkSession, root: str) -> DataFrame:
    index, _ = load_index(spark, root)
    fps = index.groupBy("fp").agg(F.count(F.lit(1)).alias("n"), F.min("image_id").alias("node"))
    pairs = fingerprint_near_pairs(spark, root)
    edges = (pairs.join(fps.select(F.col("fp").alias("fp_a"), F.col("node").alias("src")), "fp_a")
             .join(fps.select(F.col("fp").alias("fp_b"), F.col("node").alias("dst")), "fp_b")
             .select("src", "dst"))
    nodes = fps.select(F.col("node").alias("id"))
    comps = connected_components(nodes, edges)
    fp_group = fps.join(comps.withColumnRenamed("id", "node"), "node")
    sizes = fp_group.groupBy("component").agg(F.sum("n").alias("group_size"))
    out = (index.select("image_id", "fp").join(fp_group.select("fp", "component"), "fp")
           .join(sizes.filter("group_size >= 2"), "component"))
    return out.select("image_id", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Images of near-duplicate families (connected within the radius), stored per index version."""
    name = "families/" + hash_index_path(spark, root).rstrip("/").split("/")[-2]
    path = store.latest_version(spark, name, tag="groups")
    if path is None:
        path = store.write_version(_families(spark, root), name, {"index": hash_index_path(spark, root)},
                                   tag="groups")
    return store.read_version(spark, path)


def original_claims(spark: SparkSession, root: str) -> DataFrame:
    """Per family with several owners: the first registration and the later images of others."""
    index, _ = load_index(spark, root)
    fam = near_duplicate_groups(spark, root).join(index.select("image_id", "owner_id", "registered_at"), "image_id")
    first = F.min(F.struct(F.col("registered_at").isNull().alias("_late"), "registered_at", "image_id", "owner_id"))
    per = fam.groupBy("group_id").agg(first.alias("_o"), F.countDistinct("owner_id").alias("_owners"))
    per = per.filter("_owners >= 2").select("group_id", F.col("_o.image_id").alias("original_id"),
                                           F.col("_o.owner_id").alias("original_owner_id"))
    out = fam.join(per, "group_id")
    is_original = F.col("image_id") == F.col("original_id")
    infringing = (~is_original & F.col("owner_id").isNotNull() & F.col("original_owner_id").isNotNull()
                  & (F.col("owner_id") != F.col("original_owner_id")))
    return out.select("image_id", "group_id", "owner_id", "original_id", "original_owner_id",
                      is_original.alias("is_original"), F.coalesce(infringing, F.lit(False)).alias("infringing"))


def owner_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: indexed images, originals, images copied by others, own infringing images."""
    index, _ = load_index(spark, root)
    claims = original_claims(spark, root)
    owners = index.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_images"))
    mine = claims.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.when(F.col("is_original"), 1)).alias("n_originals"),
        F.count(F.when(F.col("infringing"), 1)).alias("n_infringing"))
    copied = claims.filter("infringing").groupBy(F.col("original_owner_id").alias("owner_id")).agg(
        F.count(F.lit(1)).alias("n_copied_by_others"))
    out = owners.join(mine, "owner_id", "left").join(copied, "owner_id", "left")
    return out.select("owner_id", "n_images",
                      F.coalesce("n_originals", F.lit(0)).cast("bigint").alias("n_originals"),
                      F.coalesce("n_copied_by_others", F.lit(0)).cast("bigint").alias("n_copied_by_others"),
                      F.coalesce("n_infringing", F.lit(0)).cast("bigint").alias("n_infringing"))


def _place(registered_at: str = "registered_at"):
    """What orders registrations: time, unknown times last, then the smaller id."""
    return F.struct(F.col(registered_at).isNull(), registered_at, "image_id")


def family_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of registration, how many images are near an earlier one and how many are the first of their kind.

    Copies of one fingerprint all follow its first image, so only the first images of near fingerprints are compared.
    """
    index, _ = load_index(spark, root)
    firsts = index.groupBy("fp").agg(F.min(_place()).alias("first")).checkpoint()
    pairs = (fingerprint_near_pairs(spark, root)
             .join(firsts.select(F.col("fp").alias("fp_a"), F.col("first").alias("first_a")), "fp_a")
             .join(firsts.select(F.col("fp").alias("fp_b"), F.col("first").alias("first_b")), "fp_b"))
    later = F.when(F.col("first_a") < F.col("first_b"), F.col("fp_b")).otherwise(F.col("fp_a"))
    followers = pairs.select(later.alias("fp")).distinct().withColumn("follows", F.lit(True))
    images = index.join(firsts, "fp").join(followers, "fp", "left")
    joined = (_place() != F.col("first")) | F.coalesce("follows", F.lit(False))
    day = F.date_from_unix_date(F.floor(F.unix_micros("registered_at") / 86_400_000_000).cast("int"))
    return images.groupBy(day.alias("registered_day")).agg(F.count_if(joined).alias("n_joined"), F.count_if(~joined).alias("n_started"))


OWNER_BLOCK = 512  # owners of one family that meet in one task


def owner_overlap(members: DataFrame, block: int = OWNER_BLOCK) -> DataFrame:
    """Pairs of owners with images in common families, and who came first how often.

    ``members`` has (group_id, image_id, owner_id, registered_at). Each owner counts once per family, by their first image
    there. A family with many owners is cut into blocks, and every pair of blocks is joined on its own.
    """
    entries = members.filter("owner_id is not null").groupBy("group_id", "owner_id").agg(F.min(_place()).alias("entry"))
    blocks = entries.groupBy("group_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    entries = entries.join(blocks, "group_id").withColumn("own", F.pmod(F.xxhash64("owner_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = entries.select("group_id", F.col("own").alias("i"), others.alias("j"), F.col("owner_id").alias("owner_a"), F.col("entry").alias("entry_a"))
    b = entries.select("group_id", others.alias("i"), F.col("own").alias("j"), F.col("owner_id").alias("owner_b"), F.col("entry").alias("entry_b"))
    pairs = a.join(b, ["group_id", "i", "j"]).filter("owner_a < owner_b").groupBy("owner_a", "owner_b").agg(
        F.count(F.lit(1)).alias("n_families"), F.count_if(F.col("entry_a") < F.col("entry_b")).alias("n_a_first"))
    pairs = pairs.withColumn("n_b_first", F.col("n_families") - F.col("n_a_first"))
    first = F.when(F.col("n_a_first") > F.col("n_b_first"), F.col("owner_a")).when(F.col("n_a_first") < F.col("n_b_first"), F.col("owner_b"))
    return pairs.withColumn("first_owner_id", first)


def owner_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicate families each two owners share, and who registered first in more of them."""
    index, _ = load_index(spark, root)
    return owner_overlap(near_duplicate_groups(spark, root).join(index.select("image_id", "owner_id", "registered_at"), "image_id"))
