"""Which edits of a picture the fingerprint search survives, to choose a hash size before a corpus is indexed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorscan.functions import dhash
from mirrorscan.functions.bits import hamming
from mirrorscan.operators.decode import image_features
from mirrorscan.operators.ordering import dense_number
from mirrorscan.sources import store
from mirrorscan.sources.tables import read_table

HASH_SIZES = (8, 16, 32)
RADIUS = 10


def _banner(g: np.ndarray) -> np.ndarray:
    out = g.copy()
    out[:-(-len(g) // 6)] = 255
    return out


def _trim(g: np.ndarray) -> np.ndarray:
    y, x = g.shape[0] // 20, g.shape[1] // 20
    return g[y:g.shape[0] - y, x:g.shape[1] - x]


# Edits of an (H, W) gray grid.
EDITS = {
    "brighter": lambda g: np.minimum(g.astype(np.int16) + 40, 255).astype(np.uint8),
    "half": lambda g: g[::2, ::2],
    "banner": _banner,
    "trim": _trim,
}


_MOVED = T.StructType([T.StructField("edit", T.StringType()), T.StructField("hash_size", T.IntegerType()),
                       T.StructField("distance", T.IntegerType())])


_COMPARED = T.StructType([T.StructField("moved", T.ArrayType(_MOVED)),
                          T.StructField("words", T.ArrayType(T.ArrayType(T.LongType())))])


def _compared(gray: np.ndarray) -> dict:
    """How many bits each edit changes at each hash size, and the unedited picture's words for each hash size."""
    own = {n: dhash.hash_bits(gray, n) for n in HASH_SIZES}
    moved = [{"edit": name, "hash_size": n, "distance": int((dhash.hash_bits(edited, n) != own[n]).sum())}
             for name, edited in ((name, edit(gray)) for name, edit in EDITS.items()) for n in HASH_SIZES]
    return {"moved": moved, "words": [dhash.pack(own[n], n)[1] for n in HASH_SIZES]}


def edit_distances(images: DataFrame) -> DataFrame:
    """(edit, hash_size, distance) for every valid picture of (image_id, content) and every edit.

    The edit 'other' stands for no edit but another picture: the one with the next larger id.
    """
    store.work_root(images.sparkSession)  # makes sure checkpoints have a folder
    compared = image_features(images.select("image_id", "content"), ("valid",), measures={"c": (_COMPARED, _compared)})
    rows = compared.filter("valid").select("image_id", "c.*").dropDuplicates(["image_id"])
    placed = dense_number(rows, ["image_id"], "place")
    following = placed.select((F.col("place") - 1).alias("place"), F.col("words").alias("others"))
    others = placed.join(following, "place").select(F.explode(F.array(*[
        F.struct(F.lit("other").alias("edit"), F.lit(n).alias("hash_size"),
                 hamming(F.col("words")[i], F.col("others")[i], dhash.n_words(n)).cast("int").alias("distance"))
        for i, n in enumerate(HASH_SIZES)])).alias("m"))
    return placed.select(F.explode("moved").alias("m")).select("m.*").union(others.select("m.*"))


def edit_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Per edit and hash size: how far edited pictures move, and how many the search would still find."""
    return edit_distances(read_table(spark, root, "images")).groupBy("edit", "hash_size").agg(
        F.count(F.lit(1)).alias("n_images"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"),
        F.count_if(F.col("distance") <= RADIUS).alias("n_found"))
