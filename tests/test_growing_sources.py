"""Files added to a source are worked on alone, and what was stored for earlier files stays."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirrorscan.plans import catalog, maintenance, uploads
from mirrorscan.sources import store
from mirrorscan.streaming import screening
from rows import bag, data_root


@pytest.fixture
def growing(tmp_path):
    """A registry whose images and uploads are folders holding all files but the last."""
    source = data_root("sf0.001")
    for name in os.listdir(source):
        if name not in ("images.parquet", "uploads.parquet"):
            os.symlink(f"{source}/{name}", tmp_path / name)
    rest = {}
    for name in ("images", "uploads"):
        rows = pq.read_table(f"{source}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        cut = len(rows) * 3 // 4
        pq.write_table(rows[:cut], tmp_path / f"{name}.parquet" / "part-0.parquet")
        rest[name] = rows[cut:]
    return str(tmp_path), source, rest


def _add(root: str, name: str, rows: pa.Table) -> None:
    pq.write_table(rows, f"{root}/{name}.parquet/part-1.parquet")


def _decoded(frame) -> dict[str, int]:
    """Rows in each stored version that a catalog is read from."""
    counts = {}
    for r in frame.selectExpr("split(_metadata.file_path, '/data/')[0] AS version").collect():
        counts[r.version] = counts.get(r.version, 0) + 1
    return counts


def test_only_rows_of_new_files_are_decoded(spark, growing):
    root, source, rest = growing
    before = _decoded(catalog.image_catalog(spark, root))
    maintenance.append_to_index(spark, root)
    _add(root, "images", rest["images"])
    after = _decoded(catalog.image_catalog(spark, root))
    assert len(before) == 1 and len(after) == 2 and before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) <= len(rest["images"])
    appended = maintenance.append_to_index(spark, root).collect()
    assert appended and bag(appended) == bag(maintenance.append_to_index(spark, source).collect())


def test_new_uploads_join_the_stored_feed_and_the_stream(spark, growing):
    root, source, rest = growing
    uploads.ingest_uploads(spark, root)
    stream = screening.screening_for(spark, root)
    stream.run()
    _add(root, "uploads", rest["uploads"])
    assert screening.screening_for(spark, root).root == stream.root
    for job in (uploads.ingest_uploads, screening.screen_upload_stream):
        assert bag(job(spark, root).collect()) == bag(job(spark, source).collect())


def test_a_changed_file_starts_afresh(spark, growing):
    root, _, rest = growing
    path = f"{root}/uploads.parquet"
    name = store.continued_key(spark, path)
    assert store.continued_key(spark, path) == name
    pq.write_table(rest["uploads"], f"{path}/part-0.parquet")
    assert store.continued_key(spark, path) != name
    ids = {r.upload_id for r in catalog.upload_catalog(spark, root).collect()}
    assert ids == set(rest["uploads"]["upload_id"].to_pylist())
