import pytest

from mirrorscan.plans import search


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_review_accuracy_counts_every_pair(spark, request, scale):
    root = request.getfixturevalue(scale)
    pairs = search.score_review_pairs(spark, root).collect()
    got = {r.radius: r for r in search.review_accuracy(spark, root).collect()}
    assert sorted(got) == list(range(65))
    pos = sum(1 for p in pairs if p.is_copy)
    neg = len(pairs) - pos
    for radius, row in got.items():
        tp = sum(1 for p in pairs if p.is_copy and p.distance is not None and p.distance <= radius)
        fp = sum(1 for p in pairs if not p.is_copy and p.distance is not None and p.distance <= radius)
        assert (row.tp, row.fp, row.fn, row.tn) == (tp, fp, pos - tp, neg - fp)
        assert row.precision == (tp / (tp + fp) if tp + fp else None)
        assert row.recall == (tp / pos if pos else None)
    best = search.tune_radius(spark, root).collect()
    assert len(best) == 1

    def f1(r):
        d = 2 * r.tp + r.fp + r.fn
        return 2 * r.tp / d if d else 0.0
    top = max(f1(r) for r in got.values())
    assert best[0].radius == min(r for r, row in got.items() if f1(row) == top)
