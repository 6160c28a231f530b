"""Near-duplicate documents by MinHash bands with exact verification.

1. One pass over the texts gives each document its distinct word shingles, their
   number, a 128-bit print of the whole set and a sketch (``sketching``).
2. Documents with equal prints form a class; only its smallest id goes on.
3. Classes that share a band key are compared by their sketches. Within a bucket
   only the links that connect it are kept, never all pairs; large buckets are
   split into pairs of blocks.
4. In every group linked that way, shingle sets are compared in full, and the
   links that reach the similarity form the components.

With 20 bands of 5 coordinates a pair at 0.85 shares no band once in 10^5 pairs,
and a sketch estimate 0.2 below the similarity occurs once in 10^7. Lower
similarities need more bands: at 0.80, 20 miss one pair in 2,800 and 30 one in 150,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.shingles import WordHashes, shingle_hashes
from panelcast.llm.sketching import band_keys, bin_bounds, sketch
from panelcast.llm.tables import Forest, components, gather, join_narrow, runs, split_pairs, stage

BANDS, ROWS = 20, 5
SLACK = 0.2
BUCKET_BLOCK, SET_BLOCK = 2000, 500


def _prints(size: int, bands: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, bounds = WordHashes(), bin_bounds(bands * ROWS)
        for batch in batches:
            n, high, low, sketches = [], [], [], []
            for text in batch["text"]:
                s = shingle_hashes(text, words, size)
                d = xxhash.xxh3_128_intdigest(s.tobytes())
                n.append(len(s))
                high.append((d >> 64) - (1 << 63))
                low.append((d & ((1 << 64) - 1)) - (1 << 63))
                sketches.append(sketch(s, bounds).astype(np.uint32).tobytes() if len(s) else None)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": n, "high": high, "low": low, "sketch": sketches,
            })

    return run


def _bands(bands: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [
                band_keys(np.frombuffer(s, np.uint32).astype(np.uint64), bands).view(np.int64)
                for s in batch["sketch"]
            ]
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), bands),
                "key": np.concatenate(keys) if keys else np.empty(0, np.int64),
            })

    return run


def _alike(similarity: float, bands: int):
    """Links between members of a bucket whose sketches agree often enough."""
    least = int(np.floor((similarity - SLACK) * bands * ROWS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in runs(batches, ["key", "low", "high"]):
            ids, block = g["id"].to_numpy(), g["block"].to_numpy()
            rows = np.frombuffer(b"".join(g["sketch"]), np.uint32).reshape(len(g), -1)
            trees, src, dst = Forest(len(g)), [], []
            across = g["low"].iloc[0] != g["high"].iloc[0]
            for a in range(len(g) - 1):
                near = (rows[a + 1 :] == rows[a]).sum(axis=1) >= least
                if across:
                    near &= block[a + 1 :] != block[a]
                for b in np.flatnonzero(near) + a + 1:
                    if trees.join(a, b):
                        src.append(ids[a])
                        dst.append(ids[b])
            if src:
                yield pd.DataFrame({"src": src, "dst": dst})

    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"], "group": batch["group"], "members": batch["members"],
                "shingles": [shingle_hashes(t, words, size).tobytes() for t in batch["text"]],
            })

    return run


def _linked(percent: int):
    """Links between documents whose full sets reach the similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in runs(batches, ["group", "low", "high"]):
            ids, block = g["id"].to_numpy(), g["block"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in g["shingles"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)))
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            across = g["low"].iloc[0] != g["high"].iloc[0]
            trees, src, dst = Forest(len(g)), [], []
            mark = np.zeros(len(values), np.int64)
            for a in range(len(g) - 1):
                own = codes[starts[a] : starts[a + 1]]
                mark[own] = 1
                common = np.add.reduceat(mark[codes[starts[a + 1] :]], starts[a + 1 : -1] - starts[a + 1])
                mark[own] = 0
                near = 100 * common >= percent * (sizes[a] + sizes[a + 1 :] - common)
                if across:
                    near &= block[a + 1 :] != block[a]
                for b in np.flatnonzero(near) + a + 1:
                    if trees.join(a, b):
                        src.append(ids[a])
                        dst.append(ids[b])
            if src:
                yield pd.DataFrame({"src": src, "dst": dst})

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, bands: int = BANDS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept. Null, empty and white-space texts have no shingles and stay
    alone. Repeated rows of one doc_id are returned as often as they came; other
    columns are ignored.
    """
    similarity = percent / 100
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stage(
        texts.mapInPandas(_prints(size, bands), "doc_id long, n_shingles long, high long, low long, sketch binary"),
        "prints",
    )
    filled = prints.where("n_shingles > 0")
    classes = filled.groupBy("high", "low").agg(F.min("doc_id").alias("id"))
    sketches = stage(
        filled.join(classes, ["high", "low"]).where("doc_id = id").select("id", "sketch").dropDuplicates(["id"]),
        "sketches",
    )
    keys = sketches.mapInPandas(_bands(bands), "id long, key long")
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = keys.join(shared, "key").join(sketches, "id")
    alike = gather(split_pairs(buckets, "members", "id", BUCKET_BLOCK), "key", "low", "high").mapInPandas(
        _alike(similarity, bands), "src long, dst long"
    )
    groups = components(alike).withColumnRenamed("component", "group")
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    sets = (
        join_narrow(texts.withColumnRenamed("doc_id", "id"), groups.join(sizes, "group"), "id")
        .mapInPandas(_sets(size), "id long, group long, members long, shingles binary")
        .dropDuplicates(["id"])
    )
    links = gather(split_pairs(sets, "members", "id", SET_BLOCK), "group", "low", "high").mapInPandas(
        _linked(percent), "src long, dst long"
    )
    found = components(links)
    joined = classes.join(found, "id", "left").select(
        "high", "low", F.coalesce("component", "id").alias("component_id")
    )
    return (
        prints.drop("sketch").join(joined, ["high", "low"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table at similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
