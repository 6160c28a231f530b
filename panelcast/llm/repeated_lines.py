"""Delete lines that an earlier document already holds, by pairwise alignment.

Single lines are often shared by chance or by custom, so documents are paired by
rarer keys: every shortest run of lines with ``min_words`` words is hashed, and each
document that holds a run meets the first document (by doc_id) that does. That is at
most one pair per run, however many documents share it, and still every repeated
block of that length meets an earlier home. Each pair is aligned by patience diff,
and aligned blocks of ``min_words`` words or more are deleted from the later one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import stage


def _read_lines(min_words: int):
    """Each document's lines that are not blank: place, hash and words; and its runs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, hashes, words, runs = [], [], [], []
            for text in batch["text"]:
                lines = [(k, s) for k, line in enumerate((text or "").split("\n")) if (s := line.strip())]
                h = [xxhash.xxh3_64_intdigest(s.encode("utf-8", "surrogatepass")) - (1 << 63) for _, s in lines]
                w = [len(s.split()) for _, s in lines]
                ids = np.array(h, np.int64)
                keys = {xxhash.xxh3_64_intdigest(ids[i:j].tobytes()) - (1 << 63) for i, j in shortest_runs(w, min_words)}
                places.append([k for k, _ in lines])
                hashes.append(h)
                words.append(w)
                runs.append(list(keys))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "places": places, "hashes": hashes, "words": words, "runs": runs})

    return run


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places where ``a`` and ``b`` agree, rising in both: lines unique on both
    sides in their longest common order, with equal lines around them, and the same
    again between them. Of repeated lines, the n-th on one side counts as the n-th."""

    def numbered(items):
        seen = Counter()
        out = []
        for x in items:
            seen[x] += 1
            out.append((x, seen[x]))
        return out

    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        there = {key: j + k for k, key in enumerate(numbered(b[j:j_end]))}
        common = [(i + k, there[key]) for k, key in enumerate(numbered(a[i:i_end])) if key in there]
        # Longest rising chain of places in b, by piles with back pointers.
        tops, ends, back = [], [], []
        for n, (_, y) in enumerate(common):
            pile = bisect_left(tops, y)
            back.append(ends[pile - 1] if pile else -1)
            tops[pile:pile + 1], ends[pile:pile + 1] = [y], [n]
        chain, n = [], ends[-1] if ends else -1
        while n >= 0:
            chain.append(common[n])
            n = back[n]
        chain.reverse()
        matches += chain
        if chain:
            for (x, y), (x_end, y_end) in zip([(i - 1, j - 1), *chain], [*chain, (i_end, j_end)], strict=True):
                todo.append((x + 1, x_end, y + 1, y_end))
    return sorted(matches)


def shortest_runs(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Start and end of the shortest run with enough words from every place on."""
    out, end, held = [], 0, 0
    for start, own in enumerate(words):
        while end < len(words) and held < min_words:
            held += words[end]
            end += 1
        if held < min_words:
            break
        out.append((start, end))
        held -= own
    return out


def repeated_places(later: list, words: list[int], earlier: list, words_there: list[int], min_words: int) -> list[int]:
    """Places in ``later`` covered by blocks that also stand in ``earlier``.

    One alignment keeps the order of lines. Blocks that moved, or stand more often
    than before, are out of that order; they are found by their shortest runs.
    """
    gone, block = set(), []
    for pair in [*patience_matches(later, earlier), (-9, -9)]:
        if block and pair != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(words[i] for i, _ in block) >= min_words:
                gone.update(i for i, _ in block)
            block = []
        block.append(pair)
    if len(gone) < len(later):
        last = len(later)
        for lines, counts, places in (
            (later, words, lambda i, j: range(i, j)),
            # Read backwards, the same gives the ends of blocks.
            (later[::-1], words[::-1], lambda i, j: range(last - j, last - i)),
        ):
            other, held = (earlier, words_there) if lines is later else (earlier[::-1], words_there[::-1])
            known = {tuple(other[i:j]) for i, j in shortest_runs(held, min_words)}
            for i, j in shortest_runs(counts, min_words):
                if tuple(lines[i:j]) in known:
                    gone.update(places(i, j))
    return sorted(gone)


def _align(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [
                [int(p[k]) for k in repeated_places(h.tolist(), w.tolist(), e.tolist(), v.tolist(), min_words)]
                for p, h, w, e, v in zip(b["places"], b["hashes"], b["words"], b["earlier"], b["words_there"], strict=True)
            ]
            yield pd.DataFrame({"doc_id": b["doc_id"], "gone": found})

    return run


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """doc_id and ``gone``, the places (from 0) of the lines to delete, for each document
    of ``docs`` (doc_id, text) that repeats an earlier one. Null and empty texts have no
    lines; rows that repeat a doc_id count as one document, the first text by order."""
    lines = stage(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInPandas(
            _read_lines(min_words),
            "doc_id long, places array<int>, hashes array<long>, words array<int>, runs array<long>",
        ),
        "lines",
    )
    runs = lines.select("doc_id", F.explode("runs").alias("run"))
    homes = runs.groupBy("run").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last")).where("home < last")
    pairs = runs.join(homes, "run").where("doc_id <> home").select("doc_id", "home").distinct()
    one = lines.drop("runs").groupBy("doc_id").agg(F.min(F.struct("hashes", "words", "places")).alias("l"))
    earlier = one.select(F.col("doc_id").alias("home"), F.col("l.hashes").alias("earlier"), F.col("l.words").alias("words_there"))
    return (
        pairs.join(one, "doc_id").join(earlier, "home")
        .select("doc_id", "l.places", "l.hashes", "l.words", "earlier", "words_there")
        .mapInPandas(_align(min_words), "doc_id long, gone array<int>")
        .where(F.size("gone") > 0)
        .groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("gone")))).alias("gone"))
    )


def without_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` with repeated blocks cut from the later documents' texts.

    Adds n_lines_removed (a column of that name is replaced). All rows stay, also
    those left without text; documents that repeat nothing are unchanged.
    """
    gone = repeated_lines(docs, min_words).withColumnRenamed("doc_id", "_id").withColumnRenamed("gone", "_gone")
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_gone", k))
    return (
        docs.drop("n_lines_removed").join(gone, F.col("doc_id") == F.col("_id"), "left")
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_lines_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .drop("_id", "_gone")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without blocks of ten or more words that an earlier one holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
