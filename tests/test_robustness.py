import math

import numpy as np

import brute
from mirrorscan.functions import dhash
from mirrorscan.plans.robustness import edit_robustness


def edited(g):
    """The same edits, written out pixel by pixel."""
    h, w = len(g), len(g[0])
    yield "brighter", [[min(255, v + 40) for v in row] for row in g]
    yield "half", [[row[x] for x in range(0, w, 2)] for row in (g[y] for y in range(0, h, 2))]
    yield "banner", [[255] * w if y < math.ceil(h / 6) else row for y, row in enumerate(g)]
    yield "trim", [row[w // 20:w - w // 20] for row in g[h // 20:h - h // 20]]


def test_edits_move_fingerprints_as_far_as_measured(spark, root):
    grays = [dhash.to_gray(r["decoded"].pixels) for _, r in sorted(brute.pictures(root).items()) if r["decoded"].reason is None]
    distances = {}
    for n in (8, 16, 32):
        own = [int(dhash.fingerprint(g, n)[0], 16) for g in grays]
        distances["other", n] = [brute.far(a, b) for a, b in zip(own, own[1:])]
        for g, fp in zip(grays, own, strict=True):
            for name, e in edited(g.tolist()):
                distances.setdefault((name, n), []).append(brute.far(fp, int(dhash.fingerprint(np.array(e, np.uint8), n)[0], 16)))
    got = {(r.edit, r.hash_size): r for r in edit_robustness(spark, root).collect()}
    assert set(got) == set(distances)
    for key, d in distances.items():
        r = got[key]
        assert (r.n_images, r.max_distance, r.n_found) == (len(d), max(d), sum(x <= 10 for x in d))
        assert abs(r.mean_distance - sum(d) / len(d)) < 1e-9
