import duckdb
import pytest

from mirrorscan.plans import images, index, maintenance, vectors
from mirrorscan.plans.sql import reference_sql
from mirrorscan.sources.tables import SCHEMAS, table_path
from rows import bag, data_root

JOBS = {
    "read_manifest": index.read_manifest,
    "filter_media": images.filter_media_job,
    "account_image_listing": index.account_image_listing,
    "takedown_outcomes": maintenance.takedown_outcomes,
    "account_removal_outcomes": maintenance.account_removal_outcomes,
    "load_vectors": vectors.load_vectors,
    "vector_quarantine": vectors.vector_quarantine,
    "vector_search": vectors.vector_search,
}


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def test_every_reference_file_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    got = JOBS[name](spark, root)
    expected = _duck(root).execute(reference_sql()[name]).fetchall()
    assert bag(got.collect()) == bag(expected)
