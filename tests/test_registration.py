"""Uploads registered in order of arrival, against a loop that takes them one by one."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from mirrorscan.functions import dhash
from mirrorscan.plans import index, registration
from mirrorscan.sources import store


def one_by_one(corpus, uploads, radius=10):
    """Verdicts for uploads (received_at, upload_id, fingerprint or None), given {image_id: fingerprint}."""
    out, registered = {}, {}
    for _, u, fp in sorted(uploads, key=lambda x: x[:2]):
        if fp is None:
            out[u] = ("invalid", None, None, None)
            continue
        near = [((fp ^ c).bit_count(), kind, i) for kind, held in enumerate((corpus, registered)) for i, c in held.items()]
        best = min((x for x in near if x[0] <= radius), default=None)
        if best is None:
            registered[u] = fp
            out[u] = ("registered", None, None, None)
        else:
            out[u] = ("copy", None if best[1] else best[2], best[2] if best[1] else None, best[0])
    return out


def test_feed_equals_one_by_one(spark, sf001):
    corpus = {i: r["fp"] for i, r in brute.hash_index(sf001).items()}
    feed = brute.distinct(brute.rows(sf001, "uploads") + brute.rows(sf001, "mobile_uploads"), "upload_id")
    expected = one_by_one(corpus, [(r["received_at"], u, brute.fingerprints(r["content"], 32)) for u, r in feed.items()])
    assert {s for s, *_ in expected.values()} == {"invalid", "registered", "copy"}
    got = registration.register_uploads(spark, sf001).collect()
    assert {r.upload_id: tuple(r)[1:] for r in got} == expected
    family = "hash_index/" + index.hash_index_path(spark, sf001).rstrip("/").split("/")[-2]
    grown = store.read_version(spark, store.latest_version(spark, family, tag="uploads"))
    assert {r.upload_id for r in grown.filter("upload_id is not null").collect()} == {u for u, v in expected.items() if v[0] == "registered"}
    assert {r.image_id for r in grown.filter("upload_id is null").collect()} == set(corpus)


@pytest.fixture(scope="module")
def chains(spark):
    """Fingerprints that drift a few bits at a time, so that near pairs form long chains."""
    rng = np.random.default_rng(8)
    start = datetime.datetime(2026, 1, 1)
    uploads, fp = [], 0
    for u in range(150):
        if u % 50 == 0:
            fp = int.from_bytes(rng.bytes(128))
        for b in rng.choice(1024, 4, replace=False):
            fp ^= 1 << int(b)
        uploads.append((start + datetime.timedelta(minutes=int(rng.integers(60))), u, None if u == 7 else fp))
    uploads += [(start + datetime.timedelta(minutes=int(rng.integers(60))), 200 + k, uploads[k * 3][2]) for k in range(40)]
    return {5: uploads[20][2], 6: uploads[20][2] ^ 1}, uploads


def frames(spark, corpus, uploads):
    def row(fp):
        text = brute.hex_of(fp, 32)
        return text, dhash.words_from_hex(text, 32)
    known = spark.createDataFrame([(i, None, *row(fp)) for i, fp in corpus.items()], "image_id long, upload_id long, fp string, words array<long>")
    feed = spark.createDataFrame([(u, at, fp is not None, *(row(fp) if fp is not None else (None, None)), None) for at, u, fp in uploads],
                                 "upload_id long, received_at timestamp, valid boolean, fp string, words array<long>, account_id long")
    return known.withColumns({"owner_id": F.lit(None).cast("long"), "registered_at": F.lit(None).cast("timestamp")}), feed


def test_chains_and_batches(spark, chains):
    corpus, uploads = chains
    expected = one_by_one(corpus, uploads)
    known, feed = frames(spark, corpus, uploads)
    got = {r.upload_id: tuple(r)[1:] for r in registration.register_in_order(known, feed).collect()}
    assert got == expected
    noon = sorted(uploads)[len(uploads) // 2][0]
    early, late = feed.filter(F.col("received_at") < F.lit(noon)), feed.filter(F.col("received_at") >= F.lit(noon))
    first = registration.register_in_order(known, early)
    second = registration.register_in_order(registration.with_registered(known, early, first), late)
    assert {r.upload_id: tuple(r)[1:] for r in first.union(second).collect()} == expected


def test_no_uploads(spark, chains):
    known, feed = frames(spark, *chains)
    assert registration.register_in_order(known, feed.limit(0)).count() == 0
    alone = registration.register_in_order(known.limit(0), feed.filter("upload_id = 3")).first()
    assert alone.status == "registered"
