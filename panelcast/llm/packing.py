"""Pack documents into batches of like length.

The lengths of all documents form one histogram, whose bars are at most 1/64 wide
relative to the length, so that it stays small however many documents or however
long they are. Dynamic programming over the bars, each as long as its longest
document, finds the bucket boundaries with the least padding in total. Within a bucket, every batch holds as many documents
as fit the token budget when padded to the boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000


def token_estimate(text: str = "text") -> Column:
    """Letter runs, digit runs and single marks, as tokenizers split before merging."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("bigint")


def _bar(length: str) -> Column:
    """The length rounded up to seven significant bits, 1 at least."""
    n = F.greatest(F.col(length), F.lit(1))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(n)) - 6, F.lit(0)))
    return (F.ceil(n / step) * step).cast("bigint")


def best_boundaries(bars: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Boundaries, all among the sorted ``bars``, that minimise the padding when each
    document is padded to the next boundary."""
    m = len(bars)
    if not m:
        return []
    docs, words = np.concatenate(([0], np.cumsum(counts))), np.concatenate(([0], np.cumsum(tokens)))
    # cost[i, j]: bars i to j - 1 share the boundary of bar j - 1.
    ends = np.concatenate(([0], bars)).astype(float)
    cost = ends[None, :] * (docs[None, :] - docs[:, None]) - (words[None, :] - words[:, None])
    cost[np.tril_indices(m + 1)] = np.inf
    best, cuts = cost[0].copy(), []
    for _ in range(min(buckets, m) - 1):
        total = best[:, None] + cost
        cut = total.argmin(axis=0)
        better = total[cut, np.arange(m + 1)] < best
        cuts.append(np.where(better, cut, -1))
        best = np.where(better, total[cut, np.arange(m + 1)], best)
    out, j = [m], m
    for cut in reversed(cuts):
        if cut[j] > 0:
            j = int(cut[j])
            out.append(j)
    return [int(bars[j - 1]) for j in reversed(out)]


def pack(
    docs: DataFrame, length: Column | None = None, buckets: int = 16, tokens_per_batch: int = 65_536,
) -> DataFrame:
    """Add n_tokens, bucket_length (the boundary its bucket is padded to) and batch_id
    to every row of ``docs`` (doc_id, text); columns of these names are replaced.

    ``length`` is a column of token counts, by default an estimate from the text. A
    document longer than the budget is a batch of its own; null and empty texts have
    length 0 and go to the first bucket. Repeated rows are packed one by one. A
    bucket is dealt over tasks by a hash of the id; each share of about 50,000
    documents may end with one batch that is not full.
    """
    new = ("n_tokens", "bucket_length", "batch_id")
    sized = docs.withColumn("_n", token_estimate() if length is None else length).drop(*new).withColumnRenamed("_n", "n_tokens")
    bars = (
        sized.groupBy(_bar("n_tokens").alias("bar"))
        .agg(
            F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens"),
            F.greatest(F.max("n_tokens"), F.lit(1)).cast("bigint").alias("longest"),
        ).orderBy("bar").toArrow()
    )
    edges, counts = bars["longest"].to_numpy(), bars["docs"].to_numpy()
    bounds = best_boundaries(edges, counts, bars["tokens"].to_numpy(), buckets)
    if not bounds:
        bounds = [1]
    capacity = [max(1, tokens_per_batch // b) for b in bounds]
    held = [int(counts[(edges <= b) & (edges > a)].sum()) for a, b in zip([0, *bounds], bounds)]
    shares = [max(1, round(h / max(SHARD_ROWS, 64 * c))) for h, c in zip(held, capacity, strict=True)]
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("_bucket"))
    bucket = sum((F.col("n_tokens") > b).cast("int") for b in bounds[:-1]) + F.lit(1) if len(bounds) > 1 else F.lit(1)
    turn = F.row_number().over(Window.partitionBy("_bucket", "_share").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return (
        sized.withColumn("_bucket", bucket)
        .withColumn("_share", F.pmod(F.xxhash64(F.lit(1), "doc_id"), pick(shares)))
        .withColumn("_batch", F.floor((turn - 1) / pick(capacity)))
        .withColumn("bucket_length", pick(bounds).cast("bigint"))
        .withColumn("batch_id", F.concat_ws("-", "bucket_length", "_share", "_batch"))
        .drop("_bucket", "_share", "_batch")
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch of every document: 16 length buckets, 65,536 padded tokens a batch."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs).select("doc_id", "n_tokens", "bucket_length", "batch_id")
