import numpy as np
from pyspark.sql import functions as F

from mirrorscan.llm import nearest


def test_largest_products_equal_brute_force(spark):
    v = np.random.default_rng(1).integers(-9, 9, (300, 6)).astype(float)
    v[40:60] = v[0]  # ties
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "n long, v array<double>")
    want = []
    for q in range(0, 300, 50):
        scores = v @ v[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        want += [(q, k + 1, j, int(scores[j])) for k, j in enumerate(best)]
    got = nearest.largest_products(table, F.col("n") % 50 == 0, "n", "v").collect()
    assert sorted(map(tuple, got)) == want
