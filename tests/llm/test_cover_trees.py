"""Dual traversal finds exactly the pairs that comparing all vectors finds."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm import cover_trees
from panelcast.llm.cover_trees import RADII, Tree, close_pairs, link_vectors, net


def clustered(rng, n, size=12):
    """Clusters of all widths, with copies."""
    x = rng.normal(size=(n // 10, size))[rng.integers(0, n // 10, n)]
    x = x + rng.normal(size=(n, size)) * rng.choice([0, 0.05, 0.2, 0.6, 1], (n, 1))
    return x.astype(np.float32).astype(float)


@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.99])
def test_traversal(cosine):
    rng = np.random.default_rng(3)
    sides = []
    for _ in range(2):
        x = clustered(rng, 700)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        owner, owners, nodes = np.arange(len(x)), [], np.arange(len(x))
        for r in RADII:
            at = np.empty(len(x), int)
            at[nodes] = nodes[net(x[nodes], r)]
            owner = at[owner]
            owners.append(owner)
            nodes = np.unique(owner)
        sides.append(Tree(x, np.column_stack(owners)))
    a, b = sides
    assert len(a.levels) > 1
    got = [(int(i), int(j)) for p, q in close_pairs(a, b, cosine) for i, j in zip(p, q, strict=True)]
    assert len(got) == len(set(got))
    assert set(got) == set(zip(*(k.tolist() for k in np.nonzero(a.x @ b.x.T >= cosine)), strict=True))


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(cover_trees, "BLOCK", 150)
    rng = np.random.default_rng(8)
    x = clustered(rng, 900)
    rows = [(int(i) + 10, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1, None), (2, [0.0] * 12), (3, [float("nan")] * 12), (4, [None] + [1.0] * 11), (5, [float("inf")] * 12), (6, [])]
    df = spark.createDataFrame(rows + [(*r, 1) for r in odd], "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, True)
    root = np.arange(len(x))
    while not (root == (new := np.where(near, root, len(x)).min(axis=1))).all():
        root = new
    want = {i + 10: (int(near[i].sum()) - 1, int(root[i]) + 10, bool(root[i] == i)) for i in range(len(x))}
    assert got == want | {i: (0, i, True) for i, _ in odd}
    assert link_vectors(df.limit(0)).count() == 0
