"""Reports on screened uploads and on embeddings, compared with plain derivations from the same tables."""

from datetime import timezone

import numpy as np
import pytest

import brute
from mirrorscan.plans import screening_reports, vectors
from mirrorscan.streaming.screening import daily_screening_summary


@pytest.fixture(scope="module")
def found(root):
    """Each upload's row, and its match with the index."""
    index = brute.hash_index(root)
    return brute.pictures(root, "uploads", "upload_id"), brute.verdicts(root, index), index


def test_exported_files(spark, root, found):
    named = [v[2] for v in found[1].values() if v]
    stored = brute.pictures(root)
    got = screening_reports.export_matched_images(spark, root).collect()
    assert {r.image_id: (r.bucket, r.object_key, bytes(r.content), r.n_uploads) for r in got} == {
        i: (stored[i]["bucket"], stored[i]["object_key"], stored[i]["content"], named.count(i)) for i in named}
    assert len(got) == len(set(named))


def test_alerts_activity_and_days(spark, root, found):
    uploads, verdicts, index = found
    alerts = {u: (uploads[u]["account_id"], v[2], index[v[2]]["owner_id"], v[0]) for u, v in verdicts.items()
              if v and index[v[2]]["owner_id"] not in (None, uploads[u]["account_id"])}
    assert {r.upload_id: tuple(r)[1:] for r in screening_reports.infringement_alerts(spark, root).collect()} == alerts

    def counts(ids):
        return len(ids), sum(uploads[u]["decoded"].reason is None for u in ids), sum(verdicts[u] is not None for u in ids)

    by_account, by_day = {}, {}
    for u, r in uploads.items():
        by_account.setdefault(r["account_id"], []).append(u)
        by_day.setdefault(r["uploaded_at"].replace(tzinfo=timezone.utc).date(), []).append(u)
    assert {r.account_id: tuple(r)[1:5] for r in screening_reports.uploader_activity(spark, root).collect()} == {
        a: (*counts(ids), sum(u in alerts for u in ids)) for a, ids in by_account.items()}
    assert {r.upload_day: tuple(r)[1:] for r in daily_screening_summary(spark, root).collect()} == {
        day: (*counts(ids), sum(uploads[u]["account_id"] is None for u in ids)) for day, ids in by_day.items()}


def embeddings(root):
    """The latest valid embedding of every image."""
    best = {}
    for r in brute.rows(root, "image_vectors"):
        v = np.array([np.nan if x is None else x for x in r["embedding"] or []], float)
        if len(v) == 64 and np.isfinite(v).all() and v.any():
            place = (r["computed_at"], r["model_version"])
            if r["image_id"] not in best or place > best[r["image_id"]][0]:
                best[r["image_id"]] = (place, v)
    return {i: v for i, (_, v) in best.items()}


def test_near_copies_by_embedding(spark, root, found):
    stored, index = embeddings(root), found[2]
    near = {i: sorted((float(((v - w) ** 2).sum()), j) for j, w in stored.items() if j != i) for i, v in stored.items()}
    near = {i: [x for x in hits if x[0] <= vectors.NEAR_COPY] for i, hits in near.items()}
    got = {r.image_id: r for r in vectors.vector_near_copies(spark, root).collect()}
    assert set(got) == set(near)
    for i, hits in near.items():
        assert got[i].n_close == len(hits)
        if hits:
            assert abs(got[i].nearest_distance - hits[0][0]) < 1e-6
            assert got[i].nearest_id in {j for d, j in hits if d < hits[0][0] + 1e-6}
        else:
            assert (got[i].nearest_id, got[i].nearest_distance) == (None, None)

    rows = {r["image_id"] for r in brute.rows(root, "image_vectors")}
    assert {r.image_id: r.reason for r in vectors.missing_vectors(spark, root).collect()} == {
        i: "invalid" if i in rows else "none" for i in index if i not in stored}

    both = [i for i in index if i in stored]
    counts = {}
    for i in both:
        key = (any(j != i and brute.far(index[i]["fp"], index[j]["fp"]) <= 10 for j in both), any(j in index for _, j in near[i]))
        counts[key] = counts.get(key, 0) + 1
    assert {(r.hash_near, r.vector_near): r.n_images for r in vectors.hash_embedding_agreement(spark, root).collect()} == counts


def test_projection_signatures_keep_copies_together(spark, root):
    stored = embeddings(root)
    got = {r.image_id: r.buckets for r in vectors.projection_signatures(spark, root).collect()}
    assert set(got) == set(stored)
    assert all(len(b) == vectors.LSH_TABLES for b in got.values())
    same = {}
    for i, v in stored.items():
        assert same.setdefault(v.tobytes(), got[i]) == got[i]


def test_joined_near_copies(spark, root):
    stored = embeddings(root)
    pairs = {(i, j): float(((v - w) ** 2).sum()) for i, v in stored.items() for j, w in stored.items() if i < j}
    close = {p for p, d in pairs.items() if d <= vectors.NEAR_COPY}
    got = {(r.image_id, r.neighbor_id): r.distance for r in vectors.vector_ann_join(spark, root).collect()}
    assert all(abs(pairs[p] - d) < 1e-6 for p, d in got.items())
    assert len(close & set(got)) >= 0.9 * len(close)
