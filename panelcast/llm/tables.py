"""Helpers shared by the operators: staged tables, grouped batches, linked classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later passes read columns of the written table, whatever executor is lost.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_narrow(df: DataFrame, narrow: DataFrame, on: str, how: str = "inner", most: int = 1_000_000) -> DataFrame:
    """Join a table of a few fixed-width columns, broadcast only when it is counted
    to have at most ``most`` rows; beyond that both sides are shuffled."""
    small = narrow.limit(most + 1).count() <= most
    return df.join(F.broadcast(narrow) if small else narrow, on, how)


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of equal ``keys`` together, next to each other."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """One frame per run of equal ``keys``, also where a run crosses batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        k = batch[keys].to_numpy()
        cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist(), len(batch)]
        if held and not (held[-1][keys].to_numpy()[-1] == k[0]).all():
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.iloc[a:b])
            if b < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


class Forest:
    """Union-find over positions; ``join`` says whether two trees became one."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def split_pairs(df: DataFrame, count: str, member: str, most: int) -> DataFrame:
    """Deal each group into blocks of about ``most`` members and repeat the
    members once per pair of blocks, so that every two members meet in a task.

    Adds ``block`` (the member's own), ``low`` and ``high`` (the pair it meets in);
    groups of up to ``most`` members have the one pair (0, 0).
    """
    n = F.ceil(F.col(count) / F.lit(most)).cast("int")
    return (
        df.withColumn("_n", n)
        .withColumn("block", F.pmod(F.xxhash64(member, F.lit(11)), F.col("_n")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_n", "_other")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (src, dst): one row (id, component) per
    linked id, the component being its smallest id.

    Alternates two star contractions until each id points at its root. Minima are
    aggregated before the shuffle, so a node with very many neighbours is no
    burden for one task; nothing but two numbers per round reaches the caller.
    """
    edges = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    edges = stage(edges, "edges")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        # Larger neighbours move to the smallest node around.
        large = (
            both.where("v > u").join(low, "u").where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        large = stage(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # Smaller neighbours, and the node itself, move to the smallest of them.
        small = (
            large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct()
        )
        edges = stage(small, "edges")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == seen:
            break
        seen = tuple(row)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
