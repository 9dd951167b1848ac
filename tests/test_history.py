"""Fingerprints over time, compared with a plain walk through every image's events."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import brute
from mirrorscan.operators.periods import in_blocks, value_at
from mirrorscan.plans import history

FOREVER = datetime.max


def departures(root, images):
    """When each image was taken down for its owner, or removed with its owner's account."""
    roles = {r["account_id"]: r["role"] for r in brute.rows(root, "accounts")}
    left = {}
    for r in brute.rows(root, "takedown_requests"):
        image = images.get(r["image_id"])
        if image and image["owner_id"] is not None and image["owner_id"] == r["requester_id"]:
            left.setdefault(r["image_id"], []).append(r["requested_at"])
    for r in brute.rows(root, "account_removals"):
        if roles.get(r["requested_by"]) == "admin" and roles.get(r["account_id"], "admin") != "admin":
            for i, image in images.items():
                if image["owner_id"] == r["account_id"]:
                    left.setdefault(i, []).append(r["requested_at"])
    return {i: min(times).replace(tzinfo=None) for i, times in left.items()}


def periods(root):
    """(image_id, fp, start, end) by asking, at every moment when something happens, what the image showed."""
    images, revised, out = brute.pictures(root), {}, []
    for r in brute.pictures(root, "image_revisions", "revision_id").values():
        revised.setdefault(r["image_id"], []).append((r["replaced_at"].replace(tzinfo=None), r["revision_id"], r["fp32"]))
    left = departures(root, images)
    for i, image in images.items():
        enters = image["registered_at"].replace(tzinfo=None) if image["registered_at"] else datetime.min
        leaves = left.get(i, FOREVER)
        moments = sorted({enters, leaves, *(at for at, _, _ in revised.get(i, []))})
        shown = []
        for at in (m for m in moments if enters <= m < leaves):
            so_far = [x for x in revised.get(i, []) if x[0] <= at]
            fp = max(so_far)[2] if so_far else image["fp32"]
            if not shown or shown[-1][1] != fp:
                shown.append((at, fp))
        ends = [at for at, _ in shown[1:]] + [leaves]
        out += [(i, fp, at, end) for (at, fp), end in zip(shown, ends, strict=True) if fp is not None]
    return out


def bounds(start, end):
    return None if start == datetime.min else start, None if end == FOREVER else end


def test_history_follows_every_event(spark, root):
    got = [tuple(r) for r in history.index_history(spark, root).collect()]
    expected = [(i, brute.hex_of(fp, 32), *bounds(start, end)) for i, fp, start, end in periods(root)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_uploads_meet_what_was_protected_when_they_arrived(spark, root):
    feed = brute.pictures(root, "mobile_uploads", "upload_id") | brute.pictures(root, "uploads", "upload_id")
    known, expected = periods(root), {}
    for u, r in feed.items():
        at = r["received_at"].replace(tzinfo=None)
        near = [(brute.far(r["fp32"], fp), i, *bounds(start, end)) for i, fp, start, end in known
                if r["fp32"] is not None and start <= at < end and brute.far(r["fp32"], fp) <= 10]
        distance, image, start, end = min(near, key=lambda x: x[:2], default=(None,) * 4)
        expected[u] = (image, distance, start, end)
    got = history.verdicts_at_arrival(spark, root).collect()
    assert {r.upload_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)
    assert any(image is not None for image, *_ in expected.values())


@pytest.mark.parametrize("step", [timedelta(microseconds=1), timedelta(days=400)])
def test_values_at_the_edges_of_periods(spark, step):
    day = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    held = [(1, 5, None, day), (1, 3, day, day + 3 * step), (1, 2, day + step, day + 2 * step), (1, 9, day + step, None),
            (1, 0, day, day), (2, 1, None, None)]
    table = spark.createDataFrame(held, "key long, v long, valid_from timestamp, valid_to timestamp")
    points = [(n, key, day + (n - 3) * step) for n in range(8) for key in (1,)] + [(8, 2, day), (9, 3, day)]
    asked = spark.createDataFrame(points, "point long, key long, at timestamp")
    expected = {}
    for n, key, at in points:
        values = [v for k, v, start, end in held if k == key and (start is None or start <= at) and (end is None or at < end)]
        if values:
            expected[n] = min(values)
    got = value_at(asked, in_blocks(table, "key", F.col("v")), "point", "key", "at").collect()
    assert {r.point: r.value for r in got} == expected
