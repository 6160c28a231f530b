"""Boundaries are the best of all choices; batches keep the budget and every row."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.packing import best_boundaries, pack


@pytest.mark.parametrize("seed", range(5))
def test_least_padding(seed):
    rng = np.random.default_rng(seed)
    bars = np.unique(rng.integers(1, 200, 9))
    counts = rng.integers(1, 50, len(bars))

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= x) - x) for x, c in zip(bars, counts, strict=True))

    for k in (1, 2, 3, 20):
        best = min(padding([*c, bars[-1]]) for n in range(min(k, len(bars))) for c in combinations(bars[:-1], n))
        got = best_boundaries(bars, counts, bars * counts, k)
        assert padding(got) == best and len(got) <= k


def test_batches(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(pow(id % 90, 1.5) as int))").alias("text"), F.lit(1).alias("batch_id")
    ).union(spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (3, "long " * 5000, 1)], "doc_id long, text string, batch_id int"))
    out = pack(docs, buckets=6, tokens_per_batch=2000).collect()
    assert len(out) == 5004
    batches = {}
    for r in out:
        assert r.n_tokens == len((r.text or "").split()) <= r.bucket_length
        batches.setdefault((r.bucket_length, r.batch_id), []).append(r)
    for (bound, _), rows in batches.items():
        assert len(rows) == 1 or len(rows) * bound <= 2000
    assert len({b for b, _ in batches}) == 6
    full = sum(b * len(rows) > 2000 - b for (b, _), rows in batches.items())
    assert full >= len(batches) - 6


def test_boundaries_are_lengths_of_documents(spark):
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([0, 129, 1025, 1030, 70001])], "doc_id long, n int")
    out = pack(docs, F.col("n"), buckets=4).collect()
    assert {r.n: r.bucket_length for r in out} == {0: 1, 129: 129, 1025: 1030, 1030: 1030, 70001: 70001}


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
