"""Picture files in storage: the index follows them, and removed images lose theirs."""

import os

import numpy as np
import pytest

import brute
import pngmaker
from mirrorscan.operators.manifest import read_listing_files
from mirrorscan.plans import maintenance, storage_sync
from mirrorscan.sources import objects, store
from mirrorscan.sources.objects import ObjectFolder


def picture(seed):
    return pngmaker.encode(np.random.default_rng(seed).integers(0, 256, (12, 12, 1), np.uint8))


def test_listing_files_keep_keys_as_they_are(spark, tmp_path):
    place = tmp_path / "in box+1" / "lists"
    place.mkdir(parents=True)
    (place / "a.txt").write_bytes("é.png\r\n x\ry.png \n\n".encode())
    got = read_listing_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("in box+1/lists/a.txt", ""), ("in box+1/lists/a.txt", " x\ry.png "), ("in box+1/lists/a.txt", "é.png\r")]


@pytest.fixture()
def storage(spark, tmp_path):
    (tmp_path / "box").mkdir()
    (tmp_path / "box" / "list.txt").write_text("".join(f"{i}.png\n" for i in (1, 2, 3, 4, 9)))
    registry = spark.createDataFrame([(i, "box", f"{i}.png") for i in range(1, 8)], "image_id long, bucket string, object_key string")
    return str(tmp_path), registry, ObjectFolder(spark)


def put(spark, files, contents):
    files.put(spark.createDataFrame(list(contents.items()), "image_id long, content binary"))


def test_index_follows_storage(spark, storage):
    listings, registry, files = storage
    name = f"synced/{os.path.basename(files.path)}"

    def run():
        version = storage_sync.sync_index(spark, listings, files.path, registry, name)
        return version, {r.image_id: (r.fp, r.run) for r in storage_sync.indexed_images(spark, version).collect()}

    def expected(contents, runs):
        return {i: (brute.hex_of(brute.fingerprints(contents[i], 32), 32), n) for i, n in runs.items()}
    now = {1: picture(1), 2: picture(2), 3: b"not a picture", 5: picture(5), 8: picture(8)}  # 5 isn't listed, 8 isn't registered
    put(spark, files, now)
    first, got = run()
    assert got == expected(now, {1: 1, 2: 1})
    now |= {2: picture(22), 3: picture(3), 4: picture(4)}  # replaced, mended and new
    put(spark, files, {i: now[i] for i in (2, 3, 4)})
    second, got = run()
    assert got == expected(now, {1: 1, 2: 2, 3: 2, 4: 2})
    assert os.path.basename(run()[0]) == os.path.basename(second) != os.path.basename(first)  # nothing new, no version
    files.delete(registry.filter("image_id = 1"))
    put(spark, files, {4: b"damaged"})
    with open(os.path.join(listings, "box", "more.txt"), "w") as f:
        f.write("5.png")
    third, got = run()
    assert got == expected(now, {2: 2, 3: 2, 5: 1})
    rebuilt = storage_sync.sync_index(spark, listings, files.path, registry, name + "-again")
    columns = ["image_id", "bucket", "object_key", "fp"]
    assert sorted(storage_sync.indexed_images(spark, rebuilt).select(columns).collect()) == sorted(
        storage_sync.indexed_images(spark, third).select(columns).collect())


def test_unchanged_files_are_not_read_again(spark, storage):
    listings, registry, files = storage
    name = f"synced/{os.path.basename(files.path)}"
    put(spark, files, {1: picture(1)})
    before = storage_sync.indexed_images(spark, storage_sync.sync_index(spark, listings, files.path, registry, name)).first().fp
    path = objects.filesystem(files.files().first().path)[1]
    facts, size = os.stat(path), os.path.getsize(path)
    with open(path, "wb") as f:  # other bytes under the same size and time: they would show if they were read
        f.write(b"\0" * size)
    os.utime(path, ns=(facts.st_atime_ns, facts.st_mtime_ns))
    put(spark, files, {2: picture(2)})
    after = storage_sync.indexed_images(spark, storage_sync.sync_index(spark, listings, files.path, registry, name))
    assert after.filter("image_id = 1").first().fp == before and after.count() == 2


def test_purge_deletes_only_files_of_removed_images(spark, sf001):
    images = {i: r for i, r in brute.distinct(brute.rows(sf001, "images"), "image_id").items() if r["content"] is not None}
    admins = {r["account_id"] for r in brute.rows(sf001, "accounts") if r["role"] == "admin"}
    members = {r["account_id"] for r in brute.rows(sf001, "accounts")} - admins
    gone = {r["account_id"] for r in brute.rows(sf001, "account_removals") if r["requested_by"] in admins} & members
    asked = {(r["image_id"], r["requester_id"]) for r in brute.rows(sf001, "takedown_requests")}
    expected = {i: (r["owner_id"], len(r["content"]), r["owner_id"] in gone or (i, r["owner_id"]) in asked and r["owner_id"] is not None)
                for i, r in images.items()}
    files = ObjectFolder(spark)
    files.put(spark.createDataFrame([(i, r["content"]) for i, r in images.items()], "image_id long, content binary"))
    some = [i for i, (_, _, deleted) in expected.items() if deleted][:1]
    assert some
    result = maintenance.purge_removed_files(spark, sf001, files).collect()
    assert {r.image_id: tuple(r)[1:] for r in result} == expected
    left = {r.image_id: objects.read_file(r.path) for r in files.files().collect()}
    assert left == {i: r["content"] for i, r in images.items() if not expected[i][2]}
    again = maintenance.purge_removed_files(spark, sf001, files).collect()
    assert {r.image_id for r in again} == set(left) and not any(r.deleted for r in again)
    # a run that stopped half-way left some files, which the next run deletes
    put(spark, files, {some[0]: images[some[0]]["content"]})
    assert [r.image_id for r in maintenance.purge_removed_files(spark, sf001, files).filter("deleted").collect()] == some
    assert store.exists(spark, files.path)
