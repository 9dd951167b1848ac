"""Hard negatives against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorscan.llm import negatives


def plain_negatives(vectors, labels, anchors):
    out = []
    for a in anchors:
        scores = (vectors @ vectors[a]).astype(int)
        best = [int(i) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            fitting = [i for i in best if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, k + 1, i, int(scores[p]), int(scores[i])) for k, i in enumerate(fitting[:3])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(16384, 2048), (90, 7)])
def test_equal_to_full_comparison(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "DATA_BLOCK", blocks[0])
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 12, (400, 20)).astype(float)
    vectors[50:80] = vectors[10]  # ties
    labels = rng.integers(0, 4, 400)
    labels[10] = 77  # an anchor whose label no other row has
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(800, None, 1), (801, [1.0] * 19 + [None], 1), (802, [float("nan")] * 20, 2), (803, [9.0] * 20, None), (804, [9.0] * 3, 1),
           (805, [], 1), (None, [9.0] * 20, 1), rows[5]]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>, label long")
    got = negatives.hard_negatives(table, F.col("id") % 10 == 0, "id", "v", "label").collect()
    assert sorted(map(tuple, got)) == plain_negatives(vectors, labels, range(0, 400, 10))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, v array<double>, label string")
    assert negatives.hard_negatives(none, F.lit(True), "id", "v", "label").count() == 0
