"""Model jobs: k-means over fingerprints and batch embedding of corpus images."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorscan.operators.decode import image_features
from mirrorscan.operators.heavy import drop_repeats
from mirrorscan.plans.catalog import image_catalog
from mirrorscan.sources.tables import read_table

CLUSTERS = 12  # groups of the k-means alternative to signature buckets
CLUSTER_SEED = 69
GRID_VALUES = 33 * 32  # samples of the 33 x 32 grid fed to the embedding model
EMBED_DIM = 64


def fingerprint_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 12, seed 69) over the one bits of every valid image's size-32 hash."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    valid = image_catalog(spark, root).filter("valid").select("image_id", "words32")
    feats = valid.select("image_id", array_to_vector(bit_vector("words32")).alias("features"))
    feats = feats.checkpoint(eager=True)  # k-means reads its input once per iteration
    model = KMeans(k=CLUSTERS, seed=CLUSTER_SEED, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select("image_id", F.col("cluster").cast("int"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def bit_vector(words):
    """Sixteen 64-bit words -> 1,024 values of 0.0 or 1.0, bit i at index i."""
    def one(w):
        raw = np.asarray(w, dtype="<i8").view(np.uint8)
        return np.unpackbits(raw, bitorder="little").astype(np.float64)
    return words.map(one)


def random_projection_model(dim: int = EMBED_DIM, seed: int = 7):
    """A fixed linear model: centred grid samples times a seeded Gaussian matrix, unit length.

    It stands in for a trained network: it maps each image to ``dim`` values and
    keeps nearby pictures nearby, which is all the vector jobs rely on.
    """
    def make():
        w = np.random.default_rng(seed).standard_normal((GRID_VALUES, dim))

        def predict(grids: np.ndarray) -> np.ndarray:
            x = grids.astype(np.float64) - 127.5  # no gray level is 0, so no picture is embedded as zeros
            y = x @ w
            norm = np.linalg.norm(y, axis=1, keepdims=True)
            return (y / np.where(norm == 0, 1.0, norm)).astype(np.float32)
        return predict
    return make


def embed_images(images: DataFrame, make_model=None, batch_size: int = 256) -> DataFrame:
    """One embedding per valid image: (image_id, embedding array<float>).

    ``make_model`` returns a function from an (n, 1056) array of 33 x 32 gray
    grids to an (n, d) array; it is built once per Python worker and fed Arrow
    batches by ``predict_batch_udf``.
    """
    from pyspark.ml.functions import predict_batch_udf

    make_model = make_model or random_projection_model()
    grids = image_features(images.select("image_id", "content"), ("valid", "grid32")).filter("valid")

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def to_values(b):
        return b.map(lambda x: np.frombuffer(x, np.uint8).astype(np.float32))

    embed = predict_batch_udf(make_model, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                              input_tensor_shapes=[[GRID_VALUES]])
    return grids.select("image_id", embed(to_values("grid32")).alias("embedding"))


def embed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Embed every distinct valid stored image with the stand-in model."""
    return embed_images(drop_repeats(read_table(spark, root, "images").select("image_id", "content"), "image_id"))
