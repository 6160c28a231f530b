"""Targets equal those of sharing round by round; the mix comes near them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm.mixing import mix_sources, source_targets, with_copies


def shared(sizes, weights, factor=1.5, most=2.0):
    total, target, free = factor * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        level = (total - sum(target[i] for i in range(len(sizes)) if i not in free)) / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > most * sizes[i]}
        for i in free:
            target[i] = most * sizes[i] if i in full else level * weights[i]
        if not full:
            break
        free -= full
    return target


@pytest.mark.parametrize("sizes", [[10, 900, 40], [5, 5, 5, 5], [1000, 1, 1, 700, 0], [0, 0], [7]])
def test_targets(spark, sizes):
    weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
    df = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight double")
    got = [r.target for r in source_targets(df).orderBy("source").collect()]
    assert got == pytest.approx(shared(sizes, weights))


def test_mix_near_targets_and_rows_unchanged(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "big").when(F.col("id") % 3 == 0, None).otherwise("é").alias("source"),
        F.expr("array_join(array_repeat('word', cast(id % 17 as int)), ' ')").alias("text"), F.lit("kept").alias("copies"),
    )
    marked = with_copies(docs)
    for r in marked.groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.03)
        assert r.target <= 2 * r.source_size
    mix = mix_sources(docs)
    assert mix.schema == docs.schema and mix.count() == marked.agg(F.sum("copies")).first()[0]
    assert mix.exceptAll(mix_sources(docs)).count() == 0
    assert mix.select("copies").distinct().collect() == [("kept",)]


def test_odd_texts_and_empty_table(spark):
    texts = [None, "", " \t", "a\x0bb c\x1cd  e", "x" * 100_000 + " y"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r["size"] for r in with_copies(docs).collect()}
    assert got == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert mix_sources(docs.limit(0)).count() == 0
