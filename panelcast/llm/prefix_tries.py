"""The trie of conversation beginnings: who shares which turns, and what sharing saves.

Sequences of turns are cut at half their depth. All turns above a cut together name the
cut prefix, and the name stands for them in the tries that hang below it. Upper trie and
lower forests are then cut again, all of them in the same pass, until every trie is one
turn deep: after log2(depth) passes each turn knows its whole prefix by name. Totals go
the other way: each pass grafts the forests below the cuts back on, adding their sums to
the nodes above, in tries of 1, 2, 4 and more turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stage

NAME, PARENT = ["a", "b"], ["parent_a", "parent_b"]
IDS_IN_A_PIECE = 65_536
MOST_BROADCAST = 100_000


def _hashes(*parts: str | Column) -> list[Column]:
    """Two hashes that together name ``parts``."""
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(NAME, 1)]


def _conversations(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, with the hashes and words of its last turn.
    Every conversation starts with a textless row of depth 0."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    said = turns.where("conv_id is not null").select("conv_id", "turn", n_words.alias("n_words"), *_hashes(role, text))
    all_ids = said.select("conv_id") if ids is None else said.select("conv_id").union(ids.select("conv_id").where("conv_id is not null"))
    order = Window.partitionBy("conv_id").orderBy("turn", *NAME)
    return said.select("conv_id", F.row_number().over(order).alias("depth"), "n_words", *NAME).union(
        all_ids.distinct().select("conv_id", F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    )


def _named_paths(rows: DataFrame, height: int) -> DataFrame:
    """conv_id, depth, n_words, the name of the prefix that ends there, its parent's name,
    and whether the conversation ends there. ``height`` is a power of two above all depths."""
    rows = rows.repartition("conv_id").select("*", F.lit(0).cast("bigint").alias("above_a"), F.lit(0).cast("bigint").alias("above_b"))
    half = height // 2
    while half:
        block = Window.partitionBy("conv_id", F.floor(F.col("depth") / (2 * half)))
        below = F.col("depth") % (2 * half) >= half
        cut = [F.bit_xor(F.when(~below, h)).over(block) for h in _hashes("depth", *NAME)]
        rows = rows.select("conv_id", "depth", "n_words", *NAME, "above_a", "above_b", cut[0].alias("cut_a"), cut[1].alias("cut_b"))
        prefix = _hashes("above_a", "above_b", "cut_a", "cut_b")
        rows = rows.select(
            "conv_id", "depth", "n_words", *NAME,
            *[F.when(below, p).otherwise(F.col(f"above_{n}")).alias(f"above_{n}") for n, p in zip(NAME, prefix)],
        )
        half //= 2
    along = Window.partitionBy("conv_id").orderBy("depth")
    named = rows.select("conv_id", "depth", "n_words", *_hashes("above_a", "above_b", *NAME))
    return named.select(
        "*", *[F.lag(n).over(along).alias(p) for n, p in zip(NAME, PARENT)],
        F.lead("depth").over(along).isNull().alias("ends"),
    )


def _hash_lists(members: DataFrame) -> DataFrame:
    """For each name, the SHA-256 of its ascending conv_ids, comma-joined. The lists are
    put into text in pieces of bounded length, and the pieces hashed one after the other."""
    pieces = (
        members.groupBy(*NAME, F.floor(F.col("conv_id") / IDS_IN_A_PIECE).alias("piece"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, sha, out = None, None, []
        for batch in batches:
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == last:
                    sha.update(b"," + ids.encode())
                    continue
                if last:
                    out.append((*last, sha.hexdigest()))
                last, sha = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=[*NAME, "ends_sha256"])
            out = []
        if last:
            yield pd.DataFrame([(*last, sha.hexdigest())], columns=[*NAME, "ends_sha256"])

    return pieces.repartition(*NAME).sortWithinPartitions(*NAME, "piece").mapInPandas(digest, "a long, b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Nodes with very many children are few, so they are broadcast;
    no task gets all children of one of them."""
    many = max(1000, nodes.count() // MOST_BROADCAST)  # so fewer than MOST_BROADCAST nodes have more children
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(NAME, PARENT)], F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = parents.where(F.col("n_children") > many).select(*PARENT, F.col("parent_conv_id").alias("wide_id"))
    first = nodes.join(F.broadcast(wide), PARENT, "left")
    return (
        first.where("wide_id is not null").withColumn("parent_conv_id", F.col("wide_id"))
        .unionByName(
            first.where("wide_id is null").join(parents.where(F.col("n_children") <= many).drop("n_children"), PARENT, "left")
        ).drop("wide_id", *PARENT)
    )


def _graft(nodes: DataFrame, paths: DataFrame, height: int, totals: list[str]) -> DataFrame:
    """Sum ``totals`` over each node's subtree. A node's sums cover the trie it is in; a
    pass joins tries of ``half`` turns to those that they hang from."""
    half = 1
    while half < height:
        block, below = F.floor(F.col("depth") / (2 * half)).alias("block"), F.col("depth") % (2 * half)
        tops = nodes.where(below == half).select("conv_id", block, *totals)
        above = paths.where(below < half).select("conv_id", block, *NAME)
        gains = tops.join(above, ["conv_id", "block"]).groupBy(*NAME).agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
        grown = [(F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals]
        nodes = stage(nodes.join(gains, NAME, "left").select(*NAME, "conv_id", "depth", *grown), "trie-totals")
        half *= 2
    return nodes


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn,
    role, text), from the empty one at depth 0.

    conv_id is the smallest conversation that begins so, parent_conv_id that of the node
    one turn shorter; n_convs counts the conversations, n_children the turns that follow,
    n_leaves the childless nodes in the subtree. saved_tokens is what storing each turn of
    the subtree once saves, in words. ends_sha256 hashes the conversations that end here.

    Turns follow each other by ``turn``, nulls first; turns of one number follow in an
    order that their content fixes, and repeated rows are repeated turns. Null roles and
    texts are empty. Rows without conv_id are left out. ``ids`` may name conversations
    that have no turns. Without any conversation there is no node.
    """
    rows = stage(_conversations(turns, ids), "trie-turns")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    height = 2 ** int(deepest).bit_length()
    paths = stage(_named_paths(rows, height), "trie-paths")
    nodes = paths.groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "n_words", *PARENT)],
    )
    nodes = stage(nodes, "trie-nodes")
    children = nodes.groupBy(*[F.col(p).alias(n) for n, p in zip(NAME, PARENT)]).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, NAME, "left").na.fill(0, ["n_children"]), "trie-nodes")
    own = nodes.select(
        *NAME, "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"),
    )
    totals = _graft(own, paths, height, ["n_leaves", "saved_tokens"]).drop("conv_id", "depth")
    ends = _hash_lists(paths.where("ends"))
    none = hashlib.sha256(b"").hexdigest()
    return (
        _with_parents(nodes).join(totals, NAME).join(ends, NAME, "left")
        .select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
