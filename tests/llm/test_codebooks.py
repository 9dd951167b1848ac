"""Vector codes against plain loops."""

import numpy as np

from mirrorscan.llm import codebooks


def test_nearest_entry_equals_full_search():
    rng = np.random.default_rng(5)
    for width in (1, 3, 8):
        points, entries = rng.integers(-9, 9, (500, width)), rng.integers(-9, 9, (16, width))
        entries[7] = entries[3]  # a tie between entries
        distances = ((points[:, None] - entries) ** 2).sum(2)
        index, best = codebooks.nearest_entry(points, entries)
        assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes and errors of vectors in id order, one number at a time."""
    steps = [[int(np.floor(x * scale)) for x in v] for v in vectors]
    width = len(steps[0]) // parts
    codes, errors, books = [""] * len(steps), [0] * len(steps), []
    for p in range(parts):
        own = [v[p * width:(p + 1) * width] for v in steps]
        book = [list(x) for x in own[:entries]]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
        for _ in range(rounds):
            chosen = [nearest(x)[1] for x in own]
            for k in set(chosen):
                some = [x for x, c in zip(own, chosen) if c == k]
                book[k] = [sum(column) // len(some) for column in zip(*some)]
        for i, x in enumerate(own):
            error, k = nearest(x)
            codes[i] += f"{k:02x}"
            errors[i] += error
        books.append(book)
    return codes, errors, books


def test_codes_equal_plain_loops(spark):
    vectors = np.random.default_rng(2).normal(0, 0.3, (300, 16)).astype(np.float32)
    vectors[20:40] = vectors[3]
    inf = float("inf")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [None] * 16, "x"), (-3, [inf] * 16, "x"), (-4, [0.0] * 15 + [float("nan")], None)]
    table = spark.createDataFrame(rows + odd, "n long, v array<float>, code string").repartition(5)  # one name clashes
    books = codebooks.fit_codebooks(table, "n", "v", parts=4, entries=16, rounds=3)
    got = codebooks.encode_vectors(table, "v", books).orderBy("n").collect()
    codes, errors, entries = plain_codes(vectors, 4, 16, 3, 4096)
    assert books.entries.tolist() == entries
    assert [r.n for r in got] == list(range(300))
    assert [r.code for r in got] == codes and [r.error for r in got] == errors


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 5), (2, []), (3, [9e9, 0.0])], "n long, v array<double>")
    books = codebooks.fit_codebooks(table, "n", "v")
    assert {r.n: r.error for r in codebooks.encode_vectors(table, "v", books).collect()} == {1: 0, 2: 0, 3: 0}
    none = table.limit(0)
    assert codebooks.fit_codebooks(none, "n", "v") is None
    assert codebooks.encode_vectors(none, "v", None).count() == 0
