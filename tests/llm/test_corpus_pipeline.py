"""Stages of the corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from mirrorscan.llm import mixing
from mirrorscan.sources import store


def test_packing_follows_the_training_order(spark):
    rows = spark.range(600).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 60, "small").otherwise("large").alias("source"),
        F.repeat(F.lit("some words "), (F.col("id") % 50 + 200).cast("int")).alias("text"))
    epochs = {(r.doc_id, r.epoch) for r in mixing.mix_sources(rows, max_repeats=2.0).collect()}
    mixed = store.read_version(spark, store.write_version(corpus_pipeline.mix_sources(spark, rows, ""), "mixed"))
    assert mixed.columns == rows.columns and mixed.count() == len(epochs)
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").filter("start = 0").collect()
    used = {}
    for r in packed:
        used.setdefault(r.doc_id, []).append(r.sequence_id)
    twice = [s for s in used.values() if len(s) == 2]
    assert twice and all(a != b for a, b in twice)
    assert len(packed) == len(epochs)


def test_rows_without_an_id_are_passed_on(spark):
    rows = spark.createDataFrame([(1, "a", "one text"), (None, "a", "another"), (None, "a", "another")],
                                 "doc_id long, source string, text string")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix_sources):
        assert sorted(r.text for r in stage(spark, rows, "").collect()) == ["another", "another", "one text"]


def test_columns_of_any_name_stay(spark):
    rows = spark.createDataFrame([(1, "a", "some text", 3, "x", "y"), (2, "b", "more text", 4, "z", None)],
                                 "doc_id long, source string, text string, _step long, epoch string, _key string")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix_sources):
        assert sorted(set(map(tuple, stage(spark, rows, "").collect()))) == sorted(map(tuple, rows.collect()))
