"""Jobs of this package over a folder of tables: ``job(spark, folder)`` returns the result as a DataFrame."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorscan.llm import chat, codebooks, jaccard, language, mixing, nearest, negatives, packing, personal_data, quality, repeats
from mirrorscan.llm import sharding, toxicity
from mirrorscan.llm.sampling import held_out


SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and how many others it is linked to."""
    return jaccard.similar_texts(_table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has, as a digest of its words."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, repetition measures and the keep-or-reject verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A training order over all documents in which smaller sources are repeated up to four times."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; no shard holds more than 64 MiB of text."""
    return sharding.assign_shards(_table(spark, folder, "documents"), "doc_id", F.octet_length("text"), SHARD_BYTES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1,024 tokens, with a digest of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), packing.read_tokenizer())
    return pieces.select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("steps"), F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))).alias("sound"))
    found = nearest.largest_products(vectors.filter("sound"), F.col("vec_id") % 50 == 0, "vec_id", "steps")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    score = toxicity.toxicity("text", model)
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data; the spans of the strict patterns are counted and digested as well."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def counted(k: int):
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")

    counts = [counted(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every sound embedding as eight codebook entries, with the squared error of each row and of each label."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    books = codebooks.fit_codebooks(rows, "vec_id", "embedding")
    coded = codebooks.encode_vectors(rows, "embedding", books).drop("embedding").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))


def _read_back(texts: pa.Array, losses: pa.Array) -> pa.Array:
    rows = []
    for text, loss in zip(texts, losses, strict=True):
        told = text.as_py()
        turns = chat.read_turns(told)
        learned = "".join(chat.unescape(told[s["start"]:s["start"] + s["length"]]) for s in loss.as_py())
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), pa.string()] * 2, strict=True)],
        names=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation of (conv_id, turn, role, text) as training text, described by what is read back from it.

    Turns answer each other in order; those without a number come last, and equal numbers go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    messages = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
    told = chat.format_conversations(messages.withColumn("answers", F.col("message") - 1), "conv_id", "message", "answers")
    read = F.arrow_udf(_read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    return (told.select("conv_id", read("text", "loss").alias("read"), F.length("text").cast("long").alias("formatted_chars"))
            .select("conv_id", "read.*", "formatted_chars"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of the vectors (vec_id, embedding, label), scored in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = vectors.filter(codebooks.is_sound("embedding")).select("vec_id", "label", steps.alias("steps"))
    return negatives.hard_negatives(sound, F.col("vec_id") % 50 == 0, "vec_id", "steps", "label")
