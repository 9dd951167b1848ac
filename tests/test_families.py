"""Near-duplicate families over time and between owners, and differences of index versions, against plain loops."""

import datetime

import pytest
from pyspark.sql import functions as F

import brute
from mirrorscan.plans import families, maintenance

LATE = datetime.datetime.max


@pytest.fixture(scope="module")
def images(sf001):
    return brute.hash_index(sf001)


def place(r):
    at = r["registered_at"]
    return (at is None, at.replace(tzinfo=None) if at else LATE, r["image_id"])


def test_family_growth(spark, sf001, images):
    expected, before = {}, []
    for r in sorted(images.values(), key=place):
        counts = expected.setdefault(r["registered_at"].date() if r["registered_at"] else None, [0, 0])
        counts[0 if any((r["fp"] ^ fp).bit_count() <= 10 for fp in before) else 1] += 1
        before.append(r["fp"])
    got = {r.registered_day: [r.n_joined, r.n_started] for r in families.family_growth_by_day(spark, sf001).collect()}
    assert got == expected


def plain_overlap(groups):
    """{(owner_a, owner_b): [common families, a first, b first]} from lists of (place, owner)."""
    out = {}
    for members in groups:
        entries = {}
        for at, owner in sorted(members):
            entries.setdefault(owner, at)
        for a in entries:
            for b in entries:
                if a < b:
                    counts = out.setdefault((a, b), [0, 0, 0])
                    counts[0] += 1
                    counts[1 if entries[a] < entries[b] else 2] += 1
    return out


def test_owner_overlap(spark, sf001, images):
    groups = {}
    for r in families.near_duplicate_groups(spark, sf001).collect():
        image = images[r.image_id]
        if image["owner_id"] is not None:
            groups.setdefault(r.group_id, []).append((place(image), image["owner_id"]))
    expected = plain_overlap(groups.values())
    got = families.owner_pair_overlap(spark, sf001).collect()
    assert {(r.owner_a, r.owner_b): [r.n_families, r.n_a_first, r.n_b_first] for r in got} == expected
    assert all(r.first_owner_id == (None if r.n_a_first == r.n_b_first else r.owner_a if r.n_a_first > r.n_b_first else r.owner_b) for r in got)


@pytest.mark.parametrize("block", [512, 7])
def test_owner_overlap_with_one_very_large_family(spark, block):
    start = datetime.datetime(2026, 1, 1)
    rows = [(1, i, i * 37 % 60, start + datetime.timedelta(hours=i * 13 % 50) if i % 5 else None) for i in range(150)]
    rows += [(2, 200 + i, i, start) for i in range(4)] + [(2, 300, None, start)]
    table = spark.createDataFrame(rows, "group_id long, image_id long, owner_id long, registered_at timestamp")
    groups = [[((at is None, at or LATE, i), owner) for g, i, owner, at in rows if g == k and owner is not None] for k in (1, 2)]
    got = families.owner_overlap(table, block).collect()
    assert {(r.owner_a, r.owner_b): [r.n_families, r.n_a_first, r.n_b_first] for r in got} == plain_overlap(groups)


def test_version_changes(spark, sf001, images):
    listed, revised = brute.listed_keys(sf001), {}
    for r in sorted(brute.rows(sf001, "image_revisions"), key=lambda r: (r["replaced_at"], r["revision_id"])):
        revised[r["image_id"]] = r["content"]
    asked = {(r["image_id"], r["requester_id"]) for r in brute.rows(sf001, "takedown_requests")}
    old, new = {}, {}
    for i, r in brute.distinct(brute.rows(sf001, "images"), "image_id").items():
        if i in images and (r["registered_at"] is None or r["registered_at"].replace(tzinfo=None) < datetime.datetime(2026, 7, 1)):
            old[i] = brute.hex_of(images[i]["fp"], 32)
        fp = brute.fingerprints(revised.get(i, r["content"]), 32)
        if fp is not None and (r["bucket"], r["object_key"]) in listed and (r["owner_id"] is None or (i, r["owner_id"]) not in asked):
            new[i] = brute.hex_of(fp, 32)
    expected = {i: ("added" if i not in old else "removed" if i not in new else "changed", old.get(i), new.get(i))
                for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    got = maintenance.index_version_changes(spark, sf001).collect()
    assert {r.image_id: tuple(r)[1:] for r in got} == expected
    assert {c for c, *_ in expected.values()} == {"added", "removed", "changed"}


def test_comparing_versions_both_ways(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "image_id long, fp string")
    b = a.filter("image_id > 1").withColumn("fp", F.when(F.col("image_id") == 2, "w").otherwise(F.col("fp")))
    assert maintenance.compare_versions(a, a).count() == 0
    assert sorted(map(tuple, maintenance.compare_versions(a, b).collect())) == [(1, "removed", "x", None), (2, "changed", "y", "w")]
    assert sorted(map(tuple, maintenance.compare_versions(b, a).collect())) == [(1, "added", None, "x"), (2, "changed", "w", "y")]
