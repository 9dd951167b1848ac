"""Fingerprint index: corpus selection, duplicate counts, dictionary and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.functions.dhash import n_words

INDEX_COLUMNS = ["image_id", "bucket", "object_key", "owner_id", "fp", "n_same"]


def fingerprint_columns(hash_size: int) -> tuple[str, str]:
    """Catalog columns holding the hex and word forms of a fingerprint size."""
    if hash_size == 8:
        return "fp8", "words8"
    if hash_size == 32:
        return "fp32", "words32"
    raise ValueError(f"no stored fingerprints of size {hash_size}")


def listed_corpus(catalog: DataFrame, listing: DataFrame, hash_size: int = 32) -> DataFrame:
    """Valid catalog images whose (bucket, object_key) is listed, with fp and words."""
    fp, words = fingerprint_columns(hash_size)
    keys = listing.select("bucket", "object_key").distinct()
    return (catalog.filter("valid")
            .join(keys, ["bucket", "object_key"], "left_semi")
            .select("image_id", "bucket", "object_key", "owner_id", "registered_at",
                    F.col(fp).alias("fp"), F.col(words).alias("words")))


def with_same_count(corpus: DataFrame, name: str = "n_same") -> DataFrame:
    """Add the number of corpus images sharing each row's fingerprint.

    The count is a partial aggregate joined back on fp, so a fingerprint held
    by a third of the corpus is still counted in parallel.
    """
    counts = corpus.groupBy("fp").agg(F.count(F.lit(1)).alias(name))
    return corpus.join(counts, "fp")


def hash_dictionary(index: DataFrame) -> DataFrame:
    """fp -> every image bearing it (ascending image_id) and their keys in the same order."""
    grouped = index.groupBy("fp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("image_id", "object_key"))).alias("_m"),
    )
    return grouped.select("fp", "n", F.col("_m.image_id").alias("image_ids"),
                          F.col("_m.object_key").alias("object_keys"))


def band_index(fingerprints: DataFrame, hash_size: int = 32) -> DataFrame:
    """One row per (distinct fp, 64-bit band): band b holds bits 64b..64b+63."""
    distinct = fingerprints.select("fp", "words").dropDuplicates(["fp"])
    return distinct.select("fp", F.posexplode("words").alias("band", "word"))


def distinct_fingerprints(index: DataFrame) -> DataFrame:
    """(fp, words, n) per distinct fingerprint."""
    return index.groupBy("fp").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"))


def word_count(hash_size: int) -> int:
    return n_words(hash_size)
