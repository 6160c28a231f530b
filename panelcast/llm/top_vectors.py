"""Exact top-k search by inner product, pruned a block of candidates at a time.

Candidates are cut into ranges of ids, a range into blocks, and a block is a small
forward index: its vectors side by side. For each query, a block's score cannot pass
the sum over the dimensions of the query's weight times the block's largest (for
negative weights, smallest) component. Blocks are scored from the highest bound down
until the bound falls below the query's k-th score. Each pair of a query share and a
range is one task's work; the best k of all ranges are ranked at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 256
RANGE_ROWS, SHARE_ROWS = 8192, 4096


def search_range(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Rows (query place, id, score) of each query's k best among ``vectors``, ties to
    smaller ids, its own id left out. All numbers are integers held in doubles."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    cuts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds, axis=1)
    n = len(queries)
    best = np.full((n, k), -np.inf)
    owner = np.full((n, k), np.iinfo(np.int64).max)
    for turn in range(len(cuts)):
        block = turns[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(n), block] >= best[:, -1])
        if not len(open_):
            break
        for c in np.unique(block[open_]):
            rows = open_[block[open_] == c]
            part = slice(cuts[c], cuts[c] + BLOCK)
            scores = queries[rows] @ vectors[part].T
            scores[ids[part][None, :] == query_ids[rows, None]] = -np.inf
            scores = np.concatenate((best[rows], scores), axis=1)
            names = np.concatenate((owner[rows], np.broadcast_to(ids[part], (len(rows), len(ids[part])))), axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, top, axis=1)
            owner[rows] = np.take_along_axis(names, top, axis=1)
    at, rank = np.nonzero(np.isfinite(best))
    return at, owner[at, rank], best[at, rank]


def whole_vector(column: str) -> Column:
    """Whether the vector is there and all its components are finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & (F.size(column) > 0) & ~bad


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of each
    row of ``queries`` with the rows of ``candidates`` (both vec_id, vector of longs).

    A query never finds its own id; ties go to smaller ids; fewer than k rows come back
    when there are fewer candidates. Vectors must have one length, and their products
    stay below 2^53. Rows that repeat a vec_id count once.
    """
    candidates, queries = candidates.dropDuplicates(["vec_id"]), queries.dropDuplicates(["vec_id"])
    ranges = -(-candidates.count() // RANGE_ROWS)
    shares = -(-queries.count() // SHARE_ROWS)
    # Ranges of ids with about as many rows each.
    cuts = candidates.select(
        F.percentile_approx("vec_id", [i / ranges for i in range(1, ranges)], F.lit(100 * ranges)).alias("c")
    ).first()[0] if ranges > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("vec_id"))) if cuts else F.lit(0)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    held = candidates.select("vec_id", "vector", place.alias("range")).withColumn("share", spread(shares))
    asked = queries.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(max(shares, 1))).cast("int").alias("share")
    ).withColumn("range", spread(ranges))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        q, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        at, found, score = search_range(
            np.stack(left["vector"]).astype(float), q, ids, np.stack(right["vector"]).astype(float), k
        )
        return pd.DataFrame({"query_id": q[at], "vec_id": found, "score": score.astype(np.int64)})

    best = (
        asked.groupBy("range", "share").cogroup(held.groupBy("range", "share"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest products of every twentieth embedding with all others, on components
    rounded down to 64ths."""
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whole_vector("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double"))).alias("vector"))
    )
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
