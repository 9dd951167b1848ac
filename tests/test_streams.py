import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mirrorscan.plans import index, maintenance
from mirrorscan.plans.catalog import image_catalog
from mirrorscan.sources import store
from mirrorscan.streaming import screening
from mirrorscan.streaming.index_updates import Registrations, Takedowns


def _feed(table, n_parts=3):
    """Arrival files cut from a table, in table order."""
    step = max(1, table.num_rows // n_parts)
    parts = [table.slice(i * step, step) for i in range(n_parts - 1)]
    return parts + [table.slice((n_parts - 1) * step)]


def _run_with_restart(parts, make):
    # two files, a stop, then a redelivered file and the last one
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(folder, f"part-{k}.parquet"))
    make(folder).run()
    pq.write_table(parts[1], os.path.join(folder, "part-1-redelivered.parquet"))
    pq.write_table(parts[2], os.path.join(folder, "part-2.parquet"))
    stream = make(folder)
    stream.run()
    return stream


def test_takedown_stream_equals_batch_outcomes(spark, sf001):
    table = pq.read_table(f"{sf001}/takedown_requests.parquet")
    table = table.take(pc.sort_indices(table, [("requested_at", "descending")]))  # the latest requests arrive first
    idx = index.hash_index_path(spark, sf001)
    images = maintenance.stored_owners(spark, sf001)
    stream = _run_with_restart(_feed(table), lambda folder: Takedowns(
        spark, folder, idx, images, name="takedown-restart-test", max_files_per_trigger=1))
    stream._batch(spark.read.parquet(f"{sf001}/takedown_requests.parquet").dropDuplicates(["request_id"]), 1)  # a replay
    got = {r.request_id: r.outcome for r in stream.outcomes().collect()}
    exp = {r.request_id: r.outcome for r in maintenance.takedown_outcomes(spark, sf001).collect()}
    assert got == exp
    removed = {i for i, o in zip(table.column("image_id").to_pylist(), table.column("request_id").to_pylist())
               if got.get(o) == "removed"}
    left = {r.image_id for r in stream.index().collect()}
    assert not (left & removed)


def test_registration_stream_equals_batch_fingerprints(spark, sf001):
    table = pq.read_table(f"{sf001}/images.parquet")
    stream = _run_with_restart(_feed(table), lambda folder: Registrations(
        spark, folder, name="registration-restart-test", max_files_per_trigger=1))
    got = stream.index().collect()
    assert len(got) == len({r.image_id for r in got})
    exp = {(r.image_id, r.fp32) for r in image_catalog(spark, sf001).filter("valid").collect()}
    assert {(r.image_id, r.fp) for r in got} == exp


def test_dictionary_is_written_if_the_build_stopped_before_it(spark, sf001, monkeypatch):
    monkeypatch.setattr(index.store, "CODE_VERSION", "stopped build")  # names a fresh index
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(index, "_write_dictionary", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        index.write_hash_index(spark, sf001)
    images = index.hash_dictionary(spark, sf001).select(F.explode("image_ids")).count()
    assert images == index.load_index(spark, sf001)[0].count()


def test_days_are_utc_whatever_the_session_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.read.parquet(f"{sf001}/uploads.parquet").dropDuplicates(["upload_id"])
    stored = store.read_version(spark, index.hash_index_path(spark, sf001))
    want = {r.upload_id: r.day for r in rows.select("upload_id", F.to_date("uploaded_at").alias("day")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.upload_id: r.upload_day for r in screening.screen(rows, stored, 32, 10).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want
