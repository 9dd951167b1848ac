import pytest

from mirrorscan.plans import refresh
from mirrorscan.plans.maintenance import write_revised_index


@pytest.fixture(scope="module")
def tables(spark, root):
    old, new = write_revised_index(spark, root)
    uploads = refresh.upload_catalog(spark, root).filter("valid").selectExpr("upload_id", "fp32 fp", "words32 words")
    return old.collect(), new.collect(), uploads.collect(), old, new, uploads


def matches(uploads, index):
    """Each upload's first match, by comparing it with every image."""
    out = {}
    for u in uploads:
        near = [((int(u.fp, 16) ^ int(i.fp, 16)).bit_count(), i.fp, i.image_id) for i in index]
        if (best := min(near))[0] <= 10:
            out[u.upload_id] = best
    return out


def stored(rows):
    return {r.upload_id: (r.distance, r.fp, r.image_id) for r in rows.collect()}


def test_refreshed_verdicts_equal_a_new_screening(tables):
    before, after, asked, old, new, uploads = tables
    for a, b, first, second in ((old, new, before, after), (new, old, after, before), (new, new, after, after)):
        verdicts = refresh.first_matches(uploads, a)
        assert stored(verdicts) == matches(asked, first)
        assert stored(refresh.refreshed(verdicts, uploads, a, b)) == matches(asked, second)


def test_changed_verdicts_are_listed(spark, root, tables):
    before, after = matches(tables[2], tables[0]), matches(tables[2], tables[1])
    expected = {}
    for u in before.keys() | after.keys():
        (d, _, i), (e, _, j) = before.get(u, (None,) * 3), after.get(u, (None,) * 3)
        if (d, i) != (e, j):
            expected[u] = ("found" if i is None else "lost" if j is None else "changed", i, d, j, e)
    got = refresh.refresh_verdicts(spark, root).collect()
    assert {r.upload_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)
