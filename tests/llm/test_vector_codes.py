"""Codes and codebooks equal those of comparing every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np

from panelcast.llm import vector_codes as V


def brute(rows, parts=8, k=16, rounds=6):
    """Code, error and codebooks by comparing all, on Python integers."""
    rows = sorted(rows)
    cut = [[r[1][p * len(r[1]) // parts : (p + 1) * len(r[1]) // parts] for p in range(parts)] for r in rows]
    books = [[c[p] for c in cut[:k]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(c[p], book)[1], []).append(c[p])
            books[p] = [[sum(x) // len(g) for x in zip(*g)] if (g := groups.get(i)) else e for i, e in enumerate(book)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(r[0], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for r, f in zip(rows, found)], books


def test_walk_finds_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (2, 30, 5000):
        entries = rng.integers(-spread, spread, (16, 3))
        entries[9] = entries[4]  # equal entries: the lower number wins
        x = np.concatenate((rng.integers(-spread, spread, (500, 3)), entries))
        distances = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        at, best = V.nearest_entries(x, entries)
        assert (at == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_query_equals_comparing_all(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = np.concatenate((rng.normal(size=(150, 16)), np.tile(rng.normal(size=16), (50, 1)))).astype(np.float32)
    labels = [None if i % 7 == 0 else i % 3 for i in range(200)]
    rows = [(i * 3, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(1, None), (2, []), (4, [float("nan")] * 16), (5, [None] * 16), (7, [float("-inf")] * 16)]
    spark.createDataFrame(rows + [(*o, 1, "y") for o in odd], "vec_id long, embedding array<float>, label int, code string").repartition(7).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    coded, books = brute([(r[0], np.floor(4096 * np.array(r[1], np.float32).astype(float)).astype(int).tolist()) for r in rows])
    sha = hashlib.sha256(",".join(str(n) for book in books for e in book for n in e).encode()).hexdigest()
    by_label = {label: sum(c[2] for c, other in zip(coded, labels) if other == label) for label in set(labels)}
    want = [(*c, by_label[label], sha) for c, label in zip(coded, labels)]
    assert sorted(map(tuple, V.vector_codes(spark, str(tmp_path)).collect())) == want


def test_few_vectors(spark):
    schema = "vec_id long, label int, vector array<long>"
    none = spark.createDataFrame([], schema)
    assert V.encode(none, V.fit_codebooks(none)).count() == 0
    same = spark.createDataFrame([(1, 1, list(range(8))), (1, 1, list(range(8)))], schema)
    assert V.encode(same, V.fit_codebooks(same)).collect() == [(1, 1, "00" * 8, 0)] * 2
