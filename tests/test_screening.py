"""Screening of photographs, turned copies and embeddings, against plain derivations from the tables."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
import javaimages
from mirrorscan.functions import dhash, png
from mirrorscan.plans import screening
from mirrorscan.sources import store


@pytest.fixture(scope="module")
def corpus(sf001):
    return {i: r["fp"] for i, r in brute.hash_index(sf001).items()}


def nearest(fp, held, radius=10):
    return min(((fp ^ c).bit_count(), i) for i, c in held.items() if (fp ^ c).bit_count() <= radius)


def test_photos(spark, sf001, tmp_path):
    delivered = pq.read_table(f"{sf001}/photos.parquet")
    whole = next(c for c in delivered["content"].to_pylist() if c.startswith(b"\xff\xd8"))
    damaged = [whole[:len(whole) // 2], b"", None, b"not a picture"]  # made up for the test
    rows = [{**delivered.slice(0, 1).to_pylist()[0], "photo_id": -1 - k, "content": c} for k, c in enumerate(damaged)]
    pq.write_table(pa.concat_tables([delivered, pa.Table.from_pylist(rows, delivered.schema)]), tmp_path / "photos.parquet")
    pq.write_table(pq.read_table(f"{sf001}/images.parquet"), tmp_path / "images.parquet")
    root = str(tmp_path)
    photos = brute.distinct(brute.rows(root, "photos"), "photo_id")
    stored = {i: brute.fingerprints(r["content"], 8) for i, r in brute.distinct(brute.rows(root, "images"), "image_id").items()}
    stored = {i: fp for i, fp in stored.items() if fp is not None}
    got = {r.photo_id: r for r in screening.screen_photos(spark, root).collect()}
    assert set(got) == set(photos)
    kinds = set()
    for i, r in got.items():
        content = photos[i]["content"] or b""
        kinds.add((content[:2], r.valid))
        if not r.valid:
            assert tuple(r)[2:] == (None,) * 5
            continue
        other = javaimages.pixels(spark, content)
        assert (r.height, r.width) == other.shape[:2]
        small = dhash.resize(dhash.to_gray(other), 9, 8).astype(int)
        apart, fp = (small[:, 1:] - small[:, :-1]).ravel(), int(r.fp, 16)
        slack = 0 if content.startswith(png.PNG_SIGNATURE) else 2
        assert all((d > 0) == bool(fp >> b & 1) for b, d in enumerate(apart) if abs(d) > slack or not slack)
        near = [((fp ^ c).bit_count(), k) for k, c in stored.items()]
        assert (r.distance, r.image_id) == (min(near) if min(near)[0] <= 10 else (None, None))
    assert {(b"\xff\xd8", True), (b"\xff\xd8", False), (b"\x89P", True)} <= kinds
    bad = store.read_version(spark, store.latest_version(spark, "photo_quarantine"))
    assert {r.photo_id for r in bad.collect()} == {i for i, r in got.items() if not r.valid}


def test_turned_copies(spark, sf001, corpus):
    ways = {"mirror": lambda g: g[:, ::-1], "turn90": lambda g: g[::-1].T, "turn180": lambda g: g[::-1, ::-1], "turn270": lambda g: g.T[::-1],
            "mirror90": lambda g: g[::-1, ::-1].T, "mirror180": lambda g: g[::-1], "mirror270": lambda g: g.T}
    feed = brute.distinct(brute.rows(sf001, "uploads") + brute.rows(sf001, "mobile_uploads"), "upload_id")
    expected = {}
    for u, r in feed.items():
        d = png.decode_png(r["content"])
        if d.reason:
            continue
        gray = dhash.to_gray(d.pixels)
        turned = [int(dhash.fingerprint(np.ascontiguousarray(f(gray)), 32)[0], 16) for f in ways.values()]
        for i, fp in corpus.items():
            distance, way = min(((t ^ fp).bit_count(), k) for k, t in enumerate(turned))
            if distance <= 10:
                expected[u, i] = (list(ways)[way], distance)
    got = {(r.upload_id, r.image_id): (r.orientation, r.distance) for r in screening.flipped_copy_search(spark, sf001).collect()}
    assert got == expected and {way for way, _ in got.values()} > {"mirror"}


def test_fingerprint_and_embedding_together(spark, sf001, corpus):
    def current(table, key):
        best = {}
        for r in brute.rows(sf001, table):
            v = np.array(r["embedding"] if r["embedding"] is not None else [], float)
            if len(v) == 64 and np.isfinite(v).all() and v.any():
                best[r[key]] = max(best.get(r[key], ()), (r["computed_at"], r["model_version"], tuple(v)))
        return {k: np.array(v[2]) for k, v in best.items()}
    images = {i: v for i, v in current("image_vectors", "image_id").items() if i in corpus}
    queries, hashes = current("upload_vectors", "upload_id"), brute.upload_fps(sf001, 32)
    got = {r.upload_id: r for r in screening.combined_upload_verdicts(spark, sf001).collect()}
    assert set(got) == {r["upload_id"] for r in brute.rows(sf001, "uploads")}
    for u, r in got.items():
        by_hash = min((((hashes[u] ^ fp).bit_count(), brute.hex_of(fp, 32), i) for i, fp in corpus.items()), default=None) if u in hashes else None
        by_hash = by_hash if by_hash and by_hash[0] <= 10 else None
        by_vector = min((((queries[u] - v) ** 2).sum(), i) for i, v in images.items()) if u in queries else None
        by_vector = by_vector if by_vector and by_vector[0] <= 0.05 else None
        assert (r.hash_distance, r.hash_image_id) == ((by_hash[0], by_hash[2]) if by_hash else (None, None))
        assert r.vector_image_id == (by_vector[1] if by_vector else None)
        assert r.vector_distance == (pytest.approx(by_vector[0]) if by_vector else None)
        assert r.found_by == {(True, True): "both", (True, False): "hash", (False, True): "vector"}.get((bool(by_hash), bool(by_vector)), "none")
    assert {r.found_by for r in got.values()} == {"both", "hash", "vector", "none"}
