import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorscan.operators.matching import frequent_words, hamming_join, probe_masks, rarest_words
from mirrorscan.plans.search import nearest_images


def _signed(w):
    w &= (1 << 64) - 1
    return w - (1 << 64) if w >= 1 << 63 else w


def _family(rng, n_words, n_base, copies, flips):
    """Random fingerprints plus near copies with a few flipped bits (made up for the test)."""
    out = []
    for _ in range(n_base):
        base = [rng.getrandbits(64) for _ in range(n_words)]
        out.append(base)
        for _ in range(copies):
            v = list(base)
            for _ in range(rng.randint(0, flips)):
                b = rng.randrange(64 * n_words)
                v[b // 64] ^= 1 << (b % 64)
            out.append(v)
    out.append([0] * n_words)  # a flat picture
    out.append([1] * n_words)  # almost flat
    return [[_signed(w) for w in v] for v in out]


def _df(spark, vals):
    rows = {}
    for v in vals:
        rows.setdefault("".join(f"{w & ((1 << 64) - 1):016x}" for w in reversed(v)), v)
    return spark.createDataFrame(list(rows.items()), "fp string, words array<bigint>")


def _brute(q, c, r):
    out, held = set(), c.collect()
    for a in q.collect():
        for b in held:
            d = sum(bin((x ^ y) & ((1 << 64) - 1)).count("1") for x, y in zip(a.words, b.words))
            if d <= r:
                out.add((a.fp, b.fp, d))
    return out


def test_probe_masks_count():
    assert len(probe_masks(16, 2)) == 1 + 16 + 120


@pytest.mark.parametrize("n_words,radius,scheme", [(1, 10, None), (1, 3, None), (16, 10, None),
                                                    (16, 10, "sparse_top"), (2, 6, "probe")])
def test_banded_join_equals_brute_force(spark, n_words, radius, scheme):
    rng = random.Random(n_words * 100 + radius)
    q = _df(spark, _family(rng, n_words, 12, 3, radius + 3))
    c = _df(spark, _family(rng, n_words, 12, 3, radius + 3) + [r.words for r in q.collect()[:10]])
    got = set(tuple(x) for x in hamming_join(q, c, radius, n_words, scheme=scheme).collect())
    assert got == _brute(q, c, radius)


def test_sparse_values_match_across_words(spark):
    # rounded-style values: few bits, high words; a pair within the radius whose top words differ
    a = [0] * 16
    a[15] = 1 << 10
    a[14] = 3
    b = [0] * 16
    b[14] = 3
    c = [0] * 16
    c[3] = 0xFF
    q = _df(spark, [a, b, c])
    got = set(tuple(x) for x in hamming_join(q, q, 10, 16, scheme="sparse_top").collect())
    assert got == _brute(q, q, 10)


def test_banded_join_has_no_cartesian_product(spark):
    rng = random.Random(9)
    q = _df(spark, _family(rng, 16, 3, 2, 4))
    plan = hamming_join(q, q, 10, 16)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("radii", [(10, 15, 19), (2, 4), ()])
def test_nearest_images_equals_brute_force(spark, radii):
    rng = random.Random(4)
    vals = _family(rng, 1, 30, 2, 12)
    corpus = spark.createDataFrame([(i, f"{v[0] & ((1 << 64) - 1):016x}", v) for i, v in enumerate(vals)],
                                   "image_id long, fp string, words array<bigint>")
    queries = spark.createDataFrame([(100 + i, f"{v[0] & ((1 << 64) - 1):016x}", v)
                                     for i, v in enumerate(_family(random.Random(8), 1, 6, 1, 20))],
                                    "upload_id long, fp string, words array<bigint>")
    got = {(r.upload_id, r.image_id): (r.distance, r.rank)
           for r in nearest_images(queries, corpus, "upload_id", "image_id", 5, 8, radii=radii,
                                                 scan_block=3).collect()}
    exp = {}
    for q in queries.collect():
        ds = sorted((bin((q.words[0] ^ c.words[0]) & ((1 << 64) - 1)).count("1"), c.image_id)
                    for c in corpus.collect())[:5]
        for rank, (d, i) in enumerate(ds, 1):
            exp[(q.upload_id, i)] = (d, rank)
    assert got == exp


def test_words_that_many_pictures_have_are_looked_up_last(spark):
    rng = random.Random(4)
    half_flat = [v[:8] + [0] * 8 for v in _family(rng, 16, 100, 2, 12)]
    c = _df(spark, half_flat)
    q = _df(spark, half_flat[:60] + _family(rng, 16, 3, 1, 12))
    frequent = frequent_words(c, "words")
    assert {(band, word) for band, word, _ in frequent} == {(band, 0) for band in range(8, 16)}
    order, before = rarest_words(np.array(half_flat[:5]), frequent, 11)
    assert (order[:, :8] < 8).all() and before[0, 2] == (1 << order[0, 0]) + (1 << order[0, 1])
    got = [tuple(x) for x in hamming_join(q, c, 10, 16).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute(q, c, 10)
