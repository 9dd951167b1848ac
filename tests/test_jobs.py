import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from mirrorscan.operators.graph import connected_components
from mirrorscan.plans import families, index, maintenance, search
from mirrorscan.streaming.screening import Screening


@pytest.fixture(scope="module")
def expected_index(sf001):
    return brute.hash_index(sf001)


def test_build_hash_index_matches_plain_derivation(spark, sf001, expected_index):
    got = {r.image_id: (r.fp, r.n_same, r.owner_id) for r in index.build_hash_index(spark, sf001).collect()}
    exp = {i: (brute.hex_of(r["fp"], 32), r["n_same"], r["owner_id"]) for i, r in expected_index.items()}
    assert got == exp


def test_search_uploads_matches_brute_force(spark, sf001, expected_index):
    queries = brute.upload_fps(sf001, 32)
    exp = {}
    for u, q in queries.items():
        hits = sorted((bin(q ^ r["fp"]).count("1"), brute.hex_of(r["fp"], 32), i)
                      for i, r in expected_index.items() if bin(q ^ r["fp"]).count("1") <= 10)
        for rank, (d, _, i) in enumerate(hits, 1):
            exp[(u, i)] = (d, rank)
    got = {(r.upload_id, r.image_id): (r.distance, r.rank) for r in search.search_uploads(spark, sf001).collect()}
    assert got == exp


def test_range_join_8_matches_brute_force(spark, sf001):
    queries = brute.upload_fps(sf001, 8)
    corpus = {i: brute.fingerprints(r["content"], 8)
              for i, r in brute.distinct(brute.rows(sf001, "images"), "image_id").items()}
    exp = {(u, i): bin(q ^ c).count("1") for u, q in queries.items() for i, c in corpus.items()
           if c is not None and bin(q ^ c).count("1") <= 10}
    got = {(r.upload_id, r.image_id): r.distance for r in search.range_join_8(spark, sf001).collect()}
    assert got == exp


def test_near_duplicate_groups_are_components(spark, sf001, expected_index):
    ids = sorted(expected_index)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a in ids:
        for b in ids:
            if a < b and bin(expected_index[a]["fp"] ^ expected_index[b]["fp"]).count("1") <= 10:
                parent[find(a)] = find(b)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    exp = {i: (min(m), len(m)) for m in members.values() if len(m) >= 2 for i in m}
    got = {r.image_id: (r.group_id, r.group_size) for r in families.near_duplicate_groups(spark, sf001).collect()}
    assert got == exp


def test_components_ignore_edge_order(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (4, 5), (20, 20)]
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 10, 11, 20, 30]], "id long")
    a = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()
    b = connected_components(nodes, spark.createDataFrame([(d, s) for s, d in reversed(edges)],
                                                          "src long, dst long")).collect()
    assert sorted(a) == sorted(b)
    assert {r.id: r.component for r in a} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 20: 20, 30: 30}


def test_append_equals_rebuild_and_is_idempotent(spark, sf001):
    built = {(r.image_id, r.fp, r.n_same) for r in index.build_hash_index(spark, sf001).collect()}
    appended = {(r.image_id, r.fp, r.n_same) for r in maintenance.append_to_index(spark, sf001).collect()}
    assert appended == built
    idx = index.build_index_frame(spark, sf001)
    again = maintenance.upsert_images(idx, idx.filter(F.col("registered_at") >= "2026-07-01"))
    assert {(r.image_id, r.fp, r.n_same) for r in again.collect()} == built


def test_takedowns_act_once(spark, sf001, expected_index):
    requests = brute.rows(sf001, "takedown_requests")
    removed = {r["image_id"] for r in requests if r["image_id"] in expected_index
               and expected_index[r["image_id"]]["owner_id"] is not None
               and expected_index[r["image_id"]]["owner_id"] == r["requester_id"]}
    first = {r.image_id for r in maintenance.apply_takedowns(spark, sf001).collect()}
    second = {r.image_id for r in maintenance.apply_takedowns(spark, sf001).collect()}
    assert first == second == set(expected_index) - removed
    outcomes = maintenance.takedown_outcomes(spark, sf001)
    assert outcomes.count() == outcomes.select("request_id").distinct().count()


def test_screening_stream_survives_restart(spark, sf001):
    # uploads split into arrival files, fed one file per micro-batch, with a stop in between
    table = pq.read_table(f"{sf001}/uploads.parquet")
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    idx = index.hash_index_path(spark, sf001)
    for k, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(feed, f"part-{k}.parquet"))
    Screening(spark, feed, idx, name="restart-test", max_files_per_trigger=1).run()
    pq.write_table(parts[1], os.path.join(feed, "part-1-redelivered.parquet"))
    pq.write_table(parts[2], os.path.join(feed, "part-2.parquet"))
    s = Screening(spark, feed, idx, name="restart-test", max_files_per_trigger=1)
    s.run()
    got = s.final_verdicts().collect()
    assert len(got) == len({r.upload_id for r in got})
    rank1 = {r.upload_id: (r.image_id, r.distance) for r in search.search_uploads(spark, sf001).filter("rank = 1").collect()}
    assert {r.upload_id for r in got} == {r["upload_id"] for r in table.to_pylist()}
    for r in got:
        assert r.found == (r.upload_id in rank1)
        if r.found:
            assert (r.image_id, r.distance) == rank1[r.upload_id]
    total = sum(r.n_uploads for r in s.daily().collect())
    assert total == len(got)
