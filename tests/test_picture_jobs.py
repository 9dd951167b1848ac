"""Jobs over stored pictures, compared with plain derivations from the same tables."""

import numpy as np

import brute
from mirrorscan.plans import images, models
from mirrorscan.plans.index import manifest_reconciliation


def valid(root):
    return {i: r for i, r in brute.pictures(root).items() if r["decoded"].reason is None}


def gray(r):
    """Luma of a decoded picture, pixel by pixel."""
    p = r["decoded"].pixels.astype(int)
    return p[:, :, 0] if p.shape[2] == 1 else (299 * p[:, :, 0] + 587 * p[:, :, 1] + 114 * p[:, :, 2] + 500) // 1000


def sample(g, cols, rows):
    """A grid resampled by the bilinear rule, one output value at a time."""
    def axis(size, target, x):
        u = min(max((2 * x + 1) * size - target, 0), 2 * target * (size - 1))
        low, part = divmod(u, 2 * target)
        return low, min(low + 1, size - 1), 2 * target - part, part

    out = []
    for y in range(rows):
        y0, y1, a, b = axis(g.shape[0], rows, y)
        for x in range(cols):
            x0, x1, c, d = axis(g.shape[1], cols, x)
            total = a * (c * int(g[y0, x0]) + d * int(g[y0, x1])) + b * (c * int(g[y1, x0]) + d * int(g[y1, x1]))
            out.append((total + 2 * cols * rows) // (4 * cols * rows))
    return bytes(out)


def test_decoded_pictures(spark, root):
    got = images.decode_images(spark, root).collect()
    assert sorted(r.image_id for r in got) == sorted(brute.pictures(root))
    for r in got:
        d = brute.pictures(root)[r.image_id]["decoded"]
        expected = (False, None, None, None, None) if d.reason else (True, d.width, d.height, d.channels, d.pixels.tobytes())
        assert (r.valid, r.width, r.height, r.channels, r.pixels and bytes(r.pixels)) == expected


def test_gray_and_resized_pictures(spark, root):
    grays = {i: gray(r) for i, r in valid(root).items()}
    got = images.gray_images(spark, root).collect()
    assert {r.image_id: (r.width, r.height, bytes(r.gray)) for r in got} == {
        i: (g.shape[1], g.shape[0], g.astype(np.uint8).tobytes()) for i, g in grays.items()}
    assert len(got) == len(grays)
    small = images.resized_images(spark, root).collect()
    assert {r.image_id: bytes(r.pixels) for r in small} == {i: sample(g, 9, 8) for i, g in grays.items()}
    assert len(small) == len(grays)


def test_embeddings_come_from_the_given_model(spark, root):
    def means():
        return lambda grids: grids.mean(axis=1, keepdims=True)

    rows = images.read_table(spark, root, "images").dropDuplicates(["image_id"])
    got = {r.image_id: r.embedding[0] for r in models.embed_images(rows, means, batch_size=7).collect()}
    assert sorted(got) == sorted(valid(root))
    for i, r in valid(root).items():
        assert abs(got[i] - np.mean(list(sample(gray(r), 33, 32)))) < 1e-3


def test_corpus_embeddings(spark, root):
    got = models.embed_corpus(spark, root).collect()
    assert sorted(r.image_id for r in got) == sorted(valid(root))
    by_pixels = {}
    for r in got:
        assert len(r.embedding) == models.EMBED_DIM
        assert abs(np.linalg.norm(r.embedding) - 1) < 1e-4
        pixels = valid(root)[r.image_id]["decoded"].pixels
        first = by_pixels.setdefault((pixels.shape, pixels.tobytes()), r.embedding)
        assert np.allclose(first, r.embedding, atol=1e-5)


def test_clusters_hold_every_valid_picture(spark, root):
    got = {r.image_id: r.cluster for r in models.fingerprint_clusters(spark, root).collect()}
    assert sorted(got) == sorted(valid(root))
    assert 1 < len(set(got.values())) <= models.CLUSTERS
    of = {}
    for i, r in valid(root).items():
        assert of.setdefault(r["fp32"], got[i]) == got[i]

    # k-means ends near a point where no picture is much closer to another cluster's mean
    bits = {i: np.array([r["fp32"] >> b & 1 for b in range(1024)], float) for i, r in valid(root).items()}
    means = {c: np.mean([bits[i] for i in bits if got[i] == c], axis=0) for c in set(got.values())}
    own = [min(means, key=lambda c: np.sum((bits[i] - means[c]) ** 2)) == got[i] for i in bits]
    assert np.mean(own) >= 0.95


def test_quarantine_and_profile(spark, root):
    rows = brute.pictures(root)
    bad = {i: (r["decoded"].reason, None if r["content"] is None else len(r["content"])) for i, r in rows.items() if r["decoded"].reason}
    assert {r.image_id: (r.reason, r.actual_size) for r in images.image_quarantine(spark, root).collect()} == bad
    got = {r.bucket: r for r in images.corpus_profile(spark, root).collect()}
    assert set(got) == {r["bucket"] for r in rows.values()}
    for bucket, found in got.items():
        held = [r for r in rows.values() if r["bucket"] == bucket]
        good = [r["decoded"] for r in held if r["decoded"].reason is None]
        assert tuple(found)[1:] == (
            len(held), len(good), sum(r["content"] is None for r in held), sum(len(r["content"] or b"") for r in held),
            sum(d.channels > 1 for d in good), sum(r["fp8"] == 0 for r in held),
            max((d.width for d in good), default=None), max((d.height for d in good), default=None))


def grouped(rows, key):
    groups = {}
    for i, r in sorted(rows.items()):
        groups.setdefault(key(r), []).append(i)
    return [g for g in groups.values() if len(g) > 1]


def test_groups_of_equal_files_and_equal_pixels(spark, root):
    rows = brute.pictures(root)
    files = grouped({i: r for i, r in rows.items() if r["content"]}, lambda r: r["content"])
    expected = {(g[0], len(g), len({rows[i]["owner_id"] for i in g} - {None}), len({rows[i]["bucket"] for i in g}),
                 len(rows[g[0]]["content"])) for g in files}
    assert {tuple(r) for r in images.exact_copy_groups(spark, root).collect()} == expected
    same = grouped(valid(root), lambda r: (r["decoded"].pixels.shape, r["decoded"].pixels.tobytes()))
    expected = {(g[0], len(g), len({rows[i]["content"] for i in g})) for g in same}
    assert {tuple(r) for r in images.pixel_identical_groups(spark, root).collect()} == expected


def test_listings_against_stored_objects(spark, root):
    listed, stored = brute.listed_keys(root), {}
    for i, r in brute.pictures(root).items():
        key = (r["bucket"], r["object_key"])
        status = "unlisted" if key not in listed else "unreadable" if r["decoded"].reason else "ok"
        stored[(*key, i)] = status
    missing = {(*key, None): "missing" for key in listed - {k[:2] for k in stored}}
    got = manifest_reconciliation(spark, root).collect()
    assert {(r.bucket, r.object_key, r.image_id): r.status for r in got} == stored | missing
    assert len(got) == len(stored | missing)
