"""Jobs over the fingerprint index, compared with plain derivations from the same tables."""

import pytest

import brute
from mirrorscan.plans import families, index, maintenance, search


@pytest.fixture(scope="module")
def indexed(root):
    return brute.hash_index(root)


def rounded(fp):
    """A fingerprint after a trip through a double, if it still has at most 1,024 bits."""
    low = max(0, fp.bit_length() - 53)
    whole, rest = fp >> low, fp & ((1 << low) - 1)
    half = (1 << low) >> 1
    if low and (rest > half or rest == half and whole & 1):
        whole += 1
    return None if (whole << low) >> 1024 else whole << low


def test_dictionary_bands_and_shared_fingerprints(spark, root, indexed):
    held = {}
    for i in sorted(indexed):
        held.setdefault(indexed[i]["fp"], []).append(i)
    got = index.hash_dictionary(spark, root).collect()
    assert {r.fp: (r.n, r.image_ids, r.object_keys) for r in got} == {
        brute.hex_of(fp, 32): (len(m), m, [indexed[i]["object_key"] for i in m]) for fp, m in held.items()}
    assert len(got) == len(held)

    bands = {(r.fp, r.band): r.word % (1 << 64) for r in index.band_index(spark, root).collect()}
    assert bands == {(brute.hex_of(fp, 32), b): fp >> 64 * b & (1 << 64) - 1 for fp in held for b in range(16)}

    owners = {fp: {indexed[i]["owner_id"] for i in m} - {None} for fp, m in held.items()}
    assert {r.fp: (r.n_images, r.n_owners, r.owner_ids) for r in index.hash_collisions_across_owners(spark, root).collect()} == {
        brute.hex_of(fp, 32): (len(held[fp]), len(o), sorted(o)) for fp, o in owners.items() if len(o) > 1}

    got = {(r.fp_a, r.fp_b): (r.distance, r.n_a, r.n_b) for r in families.fingerprint_near_pairs(spark, root).collect()}
    assert got == {(brute.hex_of(a, 32), brute.hex_of(b, 32)): (brute.far(a, b), len(held[a]), len(held[b]))
                   for a in held for b in held if a < b and brute.far(a, b) <= 10}


def test_claims_and_exposure(spark, root, indexed):
    def place(i):
        at = indexed[i]["registered_at"]
        return (at is None, at and at.timestamp(), i)

    expected = {}
    for family in brute.families(indexed):
        if len({indexed[i]["owner_id"] for i in family} - {None}) > 1:
            first = min(family, key=place)
            theirs = indexed[first]["owner_id"]
            for i in family:
                mine = indexed[i]["owner_id"]
                expected[i] = (family[0], mine, first, theirs, i == first, None not in (mine, theirs) and mine != theirs)
    got = families.original_claims(spark, root).collect()
    assert {r.image_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)

    owners = {r["owner_id"] for r in indexed.values()} - {None}
    assert {tuple(r) for r in families.owner_exposure_report(spark, root).collect()} == {
        (o, sum(r["owner_id"] == o for r in indexed.values()), sum(c[1] == o and c[4] for c in expected.values()),
         sum(c[3] == o and c[5] for c in expected.values()), sum(c[1] == o and c[5] for c in expected.values())) for o in owners}


def test_removed_accounts_lose_their_images(spark, root, indexed):
    roles = {r["account_id"]: r["role"] for r in brute.rows(root, "accounts")}
    gone = {r["account_id"] for r in brute.rows(root, "account_removals")
            if roles.get(r["requested_by"]) == "admin" and roles.get(r["account_id"], "admin") != "admin"}
    got = maintenance.remove_accounts(spark, root).collect()
    assert {r.image_id: (r.owner_id, r.fp) for r in got} == {
        i: (r["owner_id"], brute.hex_of(r["fp"], 32)) for i, r in indexed.items() if r["owner_id"] not in gone}


def test_small_searches(spark, root):
    uploads = brute.pictures(root, "uploads", "upload_id")
    corpus = {i: r["fp8"] for i, r in brute.pictures(root).items() if r["fp8"] is not None}
    near = {u: sorted((brute.far(r["fp8"], fp), i) for i, fp in corpus.items()) for u, r in uploads.items() if r["fp8"] is not None}

    got = search.nearest_fingerprints(spark, root).collect()
    assert {(r.upload_id, r.rank): (r.distance, r.image_id) for r in got} == {
        (u, k): hit for u, hits in near.items() for k, hit in enumerate(hits[:5], 1)}

    got = {r.upload_id: tuple(r)[1:] for r in search.upload_verdicts_8(spark, root).collect()}
    assert got == {u: (u in near, True, near[u][0][1], near[u][0][0]) if u in near and near[u][0][0] <= 10
                   else (u in near, False, None, None) for u in uploads}

    got = {r.radius: tuple(r)[1:] for r in search.radius_sweep(spark, root).collect()}
    assert got == {r: (sum(d <= r for hits in near.values() for d, _ in hits), sum(hits[0][0] <= r for hits in near.values()),
                       len({corpus[i] for hits in near.values() for d, i in hits if d <= r})) for r in range(17)}

    nearest = [hits[0][0] for hits in near.values()]
    for row in search.approx_distance_quantiles(spark, root).collect():
        assert sum(d < row.distance for d in nearest) <= (row.q + 0.01) * len(nearest)
        assert sum(d <= row.distance for d in nearest) >= (row.q - 0.01) * len(nearest)


def test_reviewed_distances(spark, root):
    uploads, stored = brute.pictures(root, "uploads", "upload_id"), brute.pictures(root)

    def distance(r):
        a, b = uploads.get(r["upload_id"], {}).get("fp32"), stored.get(r["image_id"], {}).get("fp32")
        return None if a is None or b is None else brute.far(a, b)

    got = search.score_review_pairs(spark, root).collect()
    assert {r.review_id: r.distance for r in got} == {r["review_id"]: distance(r) for r in brute.rows(root, "copy_reviews")}
