"""Pairs of vectors within a cosine threshold, by dual traversal of cover trees.

Vectors of unit length are close in cosine when they are close in distance. The top
of the tree is a bounded number of pivots; each vector belongs to the nearest, and
each pivot has the radius that covers its vectors. Below, every block of vectors has
its own levels of centres with halving radii. Two nodes farther apart than the
threshold and both covering radii hold no pair, so neither do their children; only
what survives on every level is compared in full. The pairs found are exact.

A task returns sums of links and the links that connect its vectors, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import Forest, components, stage
from panelcast.llm.top_vectors import whole_vector

BLOCK, PIVOTS, SAMPLE = 8192, 256, 4096
RADII = (0.2, 0.4, 0.8)
CHUNK = 1024
# Rounding of a product of unit vectors stays far below this.
SLACK = 1e-9


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column)).reshape(len(column), -1)


def _distance(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def net(x: np.ndarray, radius: float) -> np.ndarray:
    """For each row the place of a centre within ``radius``; centres lie farther apart."""
    owner, centres = np.full(len(x), -1), np.empty(0, int)
    for start in range(0, len(x), CHUNK):
        part = np.arange(start, min(start + CHUNK, len(x)))
        if len(centres):
            near = x[part] @ x[centres].T
            best = near.argmax(axis=1)
            covered = _distance(near[np.arange(len(part)), best]) <= radius
            owner[part[covered]] = centres[best[covered]]
            part = part[~covered]
        close = _distance(x[part] @ x[part].T) <= radius
        new = []
        for i in range(len(part)):
            if owner[part[i]] < 0:
                free = close[i] & (owner[part] < 0)
                owner[part[free]] = part[i]
                owner[part[i]] = part[i]
                new.append(part[i])
        centres = np.concatenate((centres, np.array(new, int)))
    return owner


class Tree:
    """Levels from coarse to fine; the last holds the vectors themselves."""

    def __init__(self, x: np.ndarray, owners: np.ndarray):
        self.x = x
        levels = [(np.arange(len(x)), np.zeros(len(x)), None)]
        for owner in owners.T:
            below = levels[0][0]
            centres, group = np.unique(owner[below], return_inverse=True)
            # A level that hardly thins out the one below is skipped.
            if len(centres) > 0.7 * len(below):
                continue
            own = np.searchsorted(centres, owner)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, own, _distance(np.einsum("ij,ij->i", x, x[centres[own]])))
            children = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
            levels.insert(0, (centres, radius + SLACK, children))
        self.levels = levels


def close_pairs(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of all pairs that reach ``cosine``."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    todo = [(0, 0, np.arange(len(a.levels[0][0])), np.arange(len(b.levels[0][0])))]
    while todo:
        la, lb, rows, cols = todo.pop()
        (na, ra, down_a), (nb, rb, down_b) = a.levels[la], b.levels[lb]
        for start in range(0, len(rows), CHUNK):
            r = rows[start : start + CHUNK]
            products = a.x[na[r]] @ b.x[nb[cols]].T
            if down_a is None and down_b is None:
                i, j = np.nonzero(products >= cosine)
                yield na[r[i]], nb[cols[j]]
                continue
            near = products >= 1 - np.minimum(reach + ra[r][:, None] + rb[cols], 2) ** 2 / 2 - SLACK
            for i in np.flatnonzero(near.any(axis=1)):
                c = cols[near[i]]
                todo.append((
                    la + (down_a is not None), lb + (down_b is not None),
                    r[i : i + 1] if down_a is None else down_a[r[i]],
                    c if down_b is None else np.concatenate([down_b[k] for k in c]),
                ))


def _grow(block: pd.DataFrame) -> pd.DataFrame:
    """Add each vector's centre on every level, as places in the block by id."""
    block = block.sort_values("id", ignore_index=True)
    x, nodes, owners = _matrix(block["unit"]), np.arange(len(block)), []
    owner = nodes
    for radius in RADII:
        up = net(x[nodes], radius)
        at = np.empty(len(x), int)
        at[nodes] = nodes[up]
        owner = at[owner]
        owners.append(owner)
        nodes = np.unique(owner)
    return block.assign(owners=np.column_stack(owners).tolist())


def _compare(cosine: float):
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        own = pair["part"].to_numpy() == pair["low"].to_numpy()
        alone = pair["low"].iloc[0] == pair["high"].iloc[0]
        sides = []
        for mask in (own, own if alone else ~own):
            g = pair[mask].sort_values("id")
            if g.empty:
                return pd.DataFrame({"src": [], "dst": [], "links": []}).astype("int64")
            sides.append((g["id"].to_numpy(), g["copies"].to_numpy(), Tree(_matrix(g["unit"]), np.stack(g["owners"]))))
        (ids_a, n_a, a), (ids_b, n_b, b) = sides
        links_a, links_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        trees, shift, src, dst = Forest(len(ids_a) + len(ids_b)), 0 if alone else len(ids_a), [], []
        for i, j in close_pairs(a, b, cosine):
            if alone:
                i, j = i[i != j], j[i != j]
            np.add.at(links_a, i, n_b[j])
            if not alone:
                np.add.at(links_b, j, n_a[i])
            for p, q in zip(i.tolist(), j.tolist(), strict=True):
                if trees.join(p, q + shift):
                    src.append(ids_a[p])
                    dst.append(ids_b[q])
        found = [(src, dst, np.zeros(len(src), np.int64))]
        found += [(ids[n > 0], ids[n > 0], n[n > 0]) for ids, n in ((ids_a, links_a), (ids_b, links_b))]
        return pd.concat([pd.DataFrame({"src": s, "dst": d, "links": n}, dtype="int64") for s, d, n in found])

    return run


def _to_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            x = np.stack(b["vector"])
            # Scaled first, so that squares of very large or small components stay finite.
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
            near = x @ pivots.T if len(pivots) else np.ones((len(x), 1))
            node = near.argmax(axis=1)
            yield pd.DataFrame({
                "id": b["id"], "copies": b["copies"], "node": node, "unit": [v.tobytes() for v in x],
                "away": _distance(near[np.arange(len(x)), node]),
            })

    return run


def _choose_pivots(classes: DataFrame, count: int) -> np.ndarray:
    """Vectors far from each other, out of a bounded sample."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    x = np.array(sample, float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < min(count, len(x)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return x[chosen]


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id,
    embedding), linked to all others whose cosine reaches ``cosine`` (above 0).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing. Vectors must have one length. Equal vectors are compared once and counted
    as often as they stand.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    marked = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(whole_vector("embedding") & F.exists("embedding", lambda x: x != 0), doubles).alias("vector"),
    ).withColumns({"a": F.xxhash64(F.lit(1), "vector"), "b": F.xxhash64(F.lit(2), "vector")})
    classes = stage(
        marked.where("vector is not null").groupBy("a", "b")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    n = classes.count()
    pivots = _choose_pivots(classes, min(PIVOTS, -(-n // BLOCK))) if n > BLOCK else np.empty((0, 0))
    nodes = stage(
        classes.mapInPandas(_to_pivots(pivots), "id long, copies long, node int, unit binary, away double"), "nodes"
    )
    # One row per pivot: its radius and the blocks that its vectors fill.
    tops = {r["node"]: (r["r"], -(-r["n"] // BLOCK)) for r in nodes.groupBy("node").agg(F.max("away").alias("r"), F.count("*").alias("n")).collect()}
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    partners = [
        (p, q, tops[p][1], tops[q][1]) for p in tops for q in tops
        if p == q or _distance(pivots[p] @ pivots[q]) <= reach + tops[p][0] + tops[q][0]
    ]
    partners = vectors.sparkSession.createDataFrame(partners, "node int, other int, blocks int, other_blocks int")
    blocks = vectors.sparkSession.createDataFrame([(p, b) for p, (_, b) in tops.items()], "node int, blocks int")
    grown = (
        nodes.join(F.broadcast(blocks), "node")
        .withColumn("part", F.col("node") * F.lit(1 << 32) + F.pmod(F.xxhash64(F.lit(5), "id"), "blocks"))
        .select("id", "copies", "node", "part", "unit").groupBy("part")
        .applyInPandas(_grow, "id long, copies long, node int, part long, unit binary, owners array<int>")
    )
    meeting = (
        stage(grown, "trees").join(F.broadcast(partners.drop("blocks")), "node")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        .withColumn("there", F.col("other") * F.lit(1 << 32) + F.col("block"))
        .select("id", "copies", "unit", "owners", "part", F.least("part", "there").alias("low"), F.greatest("part", "there").alias("high"))
    )
    found = stage(meeting.groupBy("low", "high").applyInPandas(_compare(cosine), "src long, dst long, links long"), "links")
    linked = found.where("links > 0").groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.select("src", "dst"))
    known = classes.select("a", "b", "id", "copies").join(linked, "id", "left").join(groups, "id", "left").select(
        "a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.lit(True).alias("whole"),
    )
    return (
        marked.select("vec_id", "a", "b", F.col("vector").isNotNull().alias("whole")).join(known, ["a", "b", "whole"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the whole embeddings table at cosine 0.9."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
