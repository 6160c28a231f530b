"""Pruned search returns what scoring every pair returns."""

from __future__ import annotations

import numpy as np

from panelcast.llm import top_vectors
from panelcast.llm.top_vectors import nearest_vectors, search_range, top_products


def brute(ids, x, queries, k):
    out = []
    for q in queries:
        scored = sorted((-int(x[q] @ x[j]), int(ids[j]), int(ids[q])) for j in range(len(ids)) if j != q)[:k]
        out += [(q_id, r + 1, i, -s) for r, (s, i, q_id) in enumerate(scored)]
    return sorted(out)


def test_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "RANGE_ROWS", 500)
    monkeypatch.setattr(top_vectors, "SHARE_ROWS", 30)
    rng = np.random.default_rng(1)
    x = np.concatenate((rng.integers(-9, 9, (1500, 6)), np.tile([3, -2, 1, 0, 0, 5], (400, 1))))
    ids = rng.permutation(10_000)[: len(x)]
    df = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, x, strict=True)], "vec_id long, vector array<long>, range int")
    got = top_products(df, df.where("vec_id % 20 = 0"), k=7)
    assert sorted(map(tuple, got.collect())) == brute(ids, x, np.flatnonzero(ids % 20 == 0), 7)


def test_few_and_odd_vectors(spark, tmp_path):
    rows = [(20, [0.5, -0.1]), (40, None), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, [float("inf"), 0.0]), (4, [0.25, 1.0]), (60, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_vectors(spark, str(tmp_path)).collect() == [(20, 1, 4, 32 * 16 - 7 * 64)]
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_products(empty, empty).count() == 0


def test_blocks_are_skipped():
    # Blocks far from the query have low bounds and are never scored.
    x = np.zeros((2560, 2))
    x[:, 0] = np.repeat(np.arange(10), 256)
    at, found, score = search_range(np.array([[1.0, 0.0]]), np.array([-1]), np.arange(2560), x, 5)
    assert found.tolist() == [2304, 2305, 2306, 2307, 2308] and set(score) == {9}
