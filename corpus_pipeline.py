"""Prepare a document table for training: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is written as Parquet and
read again as the next stage's ``docs``. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.llm import jaccard, mixing, packing, personal_data, quality
from mirrorscan.sources import store


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.filter(quality.quality(F.col("text")).getField("kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of exact and near copies, keep the document with the smallest id.

    Rows without an id are passed on unchanged.
    """
    kept = jaccard.similar_texts(docs).filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]).union(docs.filter("doc_id is null"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring ``n_chars`` up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of smaller sources, twice at most, to bring sources closer to equal weights.

    Rows are written in training order. Its steps are as short as a packed sequence, so sources are mixed
    throughout, and copies of a document are far apart. Rows without an id are passed on
    unchanged, before the others.
    """
    order = mixing.mix_sources(docs.filter("doc_id is not null"), max_repeats=2.0, step_tokens=1024).select("doc_id", "epoch", "step")
    rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    unnamed = rows.filter("doc_id is null").select("row", F.lit(0).alias("epoch"), F.lit(-1).cast("long").alias("step"))
    placed = rows.join(order, "doc_id").select("row", "epoch", "step").union(unnamed)
    return placed.orderBy("step", F.xxhash64("row.doc_id", "epoch", "row.text")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of up to 1,024 in the order of the files' names and rows.

    Spark reads the largest files first, so the order is restored before packing.
    """
    ordered = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return packing.pack_documents(ordered.orderBy("_file", "_row"), packing.read_tokenizer())


STAGES = [
    ("quality rules", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each stage's result is a table in the work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        version = store.write_version(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
        docs = store.read_version(spark, version)
    return docs
