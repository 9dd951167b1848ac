import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorscan.operators.blocks import nearest_words
from mirrorscan.operators.matching import hamming_join
from mirrorscan.operators.periods import value_at
from mirrorscan.plans.search import nearest_images


def _table(spark, n, n_words=1, seed=1):
    """Made-up fingerprints, half of them near copies of others."""
    rng = np.random.default_rng(seed)
    words = rng.integers(-2**63, 2**63, (n, n_words))
    words[n // 2:] = words[:n - n // 2] ^ (np.int64(1) << rng.integers(0, 63, (n - n // 2, n_words)))
    return spark.createDataFrame([(i, w) for i, w in enumerate(words.tolist())], "fp long, words array<bigint>"), words


def _distances(a, b):
    return np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)).sum(2, dtype=np.int64)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_words,radius", [(1, 10), (1, 16), (16, 40)])
def test_short_fingerprints_are_compared_in_blocks_and_never_sent_whole(spark, n_words, radius):
    (q, a), (c, b) = _table(spark, 50, n_words), _table(spark, 90, n_words)
    found = hamming_join(q, c, radius, n_words, scheme=None if n_words == 1 else "blocks", block=20)
    assert "Broadcast" not in _plan(found)
    d = _distances(a, b)
    assert sorted(map(tuple, found.collect())) == [(i, j, d[i, j]) for i, j in zip(*np.nonzero(d <= radius))]


def test_nearest_fingerprints_take_the_first_of_equals():
    a, b = np.arange(9).reshape(-1, 1), np.repeat(np.arange(16), 100).reshape(-1, 1)
    x, y, distance = nearest_words(a, b, 150)
    expected = [(i, j) for i, row in enumerate(_distances(a, b)) for j in np.argsort(row, kind="stable")[:150]]
    assert list(zip(x, y)) == expected and (distance == _distances(a, b)[x, y]).all()


def test_nearest_images_send_no_probes_whole(spark):
    (q, _), (c, _) = _table(spark, 40), _table(spark, 60)
    queries, corpus = (t.select(F.col("fp").alias(k), F.col("fp").cast("string").alias("fp"), "words") for t, k in ((q, "u"), (c, "i")))
    assert "NestedLoop" not in _plan(nearest_images(queries, corpus, "u", "i", 5, 8))


def test_rows_with_their_bands_are_never_sent_whole(spark):
    (q, _), (c, _) = _table(spark, 30, 16), _table(spark, 30, 16)
    assert "BroadcastHashJoin" not in _plan(hamming_join(q, c, 10, 16))


def test_points_with_their_blocks_of_time_are_never_sent_whole(spark):
    points = spark.sql("select 1L as p, 'a' as fp, timestamp'2024-01-01' as at")
    blocks = spark.sql("select 'a' as fp, 60 as length, 0L as number, 7L as value")
    found = value_at(points, blocks, "p", "fp", "at")
    assert "BroadcastHashJoin" not in _plan(found) and [tuple(r) for r in found.collect()] == [(1, 7)]


def test_rows_are_stored_once_however_many_blocks_there_are(spark):
    (q, _), (c, _) = _table(spark, 50), _table(spark, 90)
    plan = _plan(hamming_join(q, c, 10, 1, block=10))
    assert "CartesianProduct" in plan and "Generate" not in plan and "Exchange" not in plan


def test_keys_are_left_out_of_the_lookup_of_words(spark):
    q, a = _table(spark, 30, 16)
    twice = q.union(q.selectExpr("fp + 100", "words"))
    found = hamming_join(twice, q, 10, 16)
    lookups = [line for line in _plan(found).splitlines() if "Generate explode" in line]
    assert lookups and not any("qk#" in line or "ck#" in line for line in lookups)
    near = [(i, j, d) for (i, j), d in np.ndenumerate(_distances(a, a)) if d <= 10]
    assert sorted(map(tuple, found.collect())) == sorted(near + [(i + 100, j, d) for i, j, d in near])
