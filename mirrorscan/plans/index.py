"""Building, storing and summarising the fingerprint index of the listed corpus.

The index is written as a version of ``hash_index/<source key>`` together with
its parameters (hash size, radius); the source key names the input files, so
searches read the index that belongs to the tables they are given and build it
only when no complete version exists yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.operators import index as ix
from mirrorscan.operators.manifest import clean_listing
from mirrorscan.operators.ordering import rank_within
from mirrorscan.plans.catalog import image_catalog
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table, table_path

HASH_SIZE = 32  # indexes are built and searched at hash size 32
RADIUS = 10  # and matches within Hamming distance 10


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per listed (bucket, object_key) with the number of lines naming it."""
    return clean_listing(read_table(spark, root, "manifest_lines"))


def _index_name(spark: SparkSession, root: str, hash_size: int) -> str:
    key = store.source_key(spark, [table_path(root, "images"), table_path(root, "manifest_lines")],
                           {"hash_size": hash_size})
    return f"hash_index/{key}"


def build_index_frame(spark: SparkSession, root: str, hash_size: int = HASH_SIZE,
                      catalog: DataFrame | None = None) -> DataFrame:
    """The index rows (with words and registration time) of the listed, valid corpus."""
    cat = catalog if catalog is not None else image_catalog(spark, root)
    corpus = ix.listed_corpus(cat, read_manifest(spark, root), hash_size)
    return ix.with_same_count(corpus)


def write_hash_index(spark: SparkSession, root: str, hash_size: int = HASH_SIZE, radius: int = RADIUS) -> str:
    """Build the index and its hash dictionary; write both as new versions."""
    name = _index_name(spark, root, hash_size)
    params = {"hash_size": hash_size, "radius": radius, "source": root}
    path = store.write_version(build_index_frame(spark, root, hash_size), name, params, tag="build")
    _write_dictionary(spark, path, name)
    return path


def _write_dictionary(spark: SparkSession, index_path: str, name: str) -> str:
    return store.write_version(ix.hash_dictionary(store.read_version(spark, index_path)),
                               name.replace("hash_index", "hash_dictionary"),
                               {**store.read_params(spark, index_path), "index": index_path}, tag="build")


def hash_index_path(spark: SparkSession, root: str, hash_size: int = HASH_SIZE) -> str:
    """The latest complete index built from these tables, building one if needed."""
    path = store.latest_version(spark, _index_name(spark, root, hash_size), tag="build")
    return path or write_hash_index(spark, root, hash_size)


def load_index(spark: SparkSession, root: str, hash_size: int = HASH_SIZE) -> tuple[DataFrame, dict]:
    path = hash_index_path(spark, root, hash_size)
    return store.read_version(spark, path), store.read_params(spark, path)


def build_hash_index(spark: SparkSession, root: str) -> DataFrame:
    """Index the listed corpus at hash size 32 and write it with its dictionary."""
    path = write_hash_index(spark, root)
    return store.read_version(spark, path).select(*ix.INDEX_COLUMNS)


def hash_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each indexed fingerprint with every image bearing it; written now if a build stopped before its dictionary."""
    index_path = hash_index_path(spark, root)
    name = _index_name(spark, root, HASH_SIZE)
    path = store.latest_version(spark, name.replace("hash_index", "hash_dictionary"), tag="build")
    return store.read_version(spark, path or _write_dictionary(spark, index_path, name))


def band_index(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen 64-bit bands per distinct indexed fingerprint."""
    index, _ = load_index(spark, root)
    return ix.band_index(index)


def hash_collisions_across_owners(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints held by images of two or more different owners."""
    index, _ = load_index(spark, root)
    grouped = index.groupBy("fp").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.countDistinct("owner_id").alias("n_owners"),
        F.sort_array(F.collect_set("owner_id")).alias("owner_ids"),
    )
    return grouped.filter("n_owners >= 2")


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Listed keys that are missing or unreadable, and stored objects never listed."""
    listed = read_manifest(spark, root).select("bucket", "object_key", F.lit(True).alias("_listed"))
    stored = image_catalog(spark, root).select("bucket", "object_key", "image_id", "valid")
    both = listed.join(stored, ["bucket", "object_key"], "full_outer")
    status = (F.when(F.col("image_id").isNull(), "missing")
              .when(F.col("_listed").isNull(), "unlisted")
              .when(~F.col("valid"), "unreadable")
              .otherwise("ok"))
    return both.select("bucket", "object_key", "image_id", status.alias("status"))


def account_image_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each account's registered images, newest first, as an account page lists them."""
    images = (read_table(spark, root, "images")
              .select("image_id", "owner_id", "object_key", "registered_at")
              .dropDuplicates(["image_id"]).filter(F.col("owner_id").isNotNull()))
    accounts = read_table(spark, root, "accounts").select(
        F.col("account_id").alias("owner_id"), F.upper(F.trim("handle")).alias("handle"))
    joined = images.join(accounts, "owner_id", "left")
    ranked = rank_within(joined, ["owner_id"],
                         [F.col("registered_at").desc_nulls_last(), F.col("image_id")], "list_position")
    return ranked.select("owner_id", "handle", "image_id", "object_key", "registered_at", "list_position")
