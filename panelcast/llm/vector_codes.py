"""Compress vectors to one short code per part, with codebooks fitted to all of them.

Vectors are cut into parts, and each part is replaced by the nearest entry of its
codebook. The nearest entry is found by walking: every entry has a list of the others by
distance. A part starts at one entry and goes along its list; at an entry that is nearer
it moves there and goes on along that entry's list, passing over entries it has met. By
the triangle inequality it may stop where the list gets further away than twice the
distance to the current entry. All numbers are integers, so results never depend on how
Spark divides the rows; per task and round only sums for the entries are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import stage
from panelcast.llm.top_vectors import whole_vector

CODED = "vec_id long, label int, code string, error long"


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the others from near to far, and their squared distances."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, -1)  # an entry comes first in its own list, and is cut off
    order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (ties to the lower number) and squared distance to it."""
    order, gaps = neighbour_lists(entries)
    at = np.zeros(len(x), np.int64)
    best = ((x - entries[0]) ** 2).sum(axis=1)
    met = np.zeros((len(x), len(entries)), bool)
    met[:, 0] = True
    going, place = np.arange(len(x)), np.zeros(len(x), np.int64)
    while order.shape[1] and len(going):
        here = at[going]
        on = gaps[here, place] <= 4 * best[going]
        going, place, here = going[on], place[on], here[on]
        there = order[here, place]
        place += 1
        new = np.flatnonzero(~met[going, there])
        rows, found = going[new], there[new]
        met[rows, found] = True
        distance = ((x[rows] - entries[found]) ** 2).sum(axis=1)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (found < here[new]))
        at[rows[nearer]], best[rows[nearer]] = found[nearer], distance[nearer]
        place[new[nearer]] = 0
        on = place < order.shape[1]
        going, place = going[on], place[on]
    return at, best


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each row and part."""
    cut = np.split(x, len(books), axis=1)
    found = [nearest_entries(part, book) for part, book in zip(cut, books, strict=True)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(books: np.ndarray):
    """Per task, the count and the component sums of the parts at each entry (place 0
    holds the count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            x = _matrix(batch["vector"])
            at, _ = _assign(x, books)
            for p, part in enumerate(np.split(x, len(books), axis=1)):
                total[p, :, 0] += np.bincount(at[:, p], minlength=books.shape[1])
                np.add.at(total[p, :, 1:], at[:, p], part)
        where = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.ravel_multi_index(where, total.shape)), pa.array(total[where])], ["cell", "total"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors`` (vec_id, vector of longs), all of
    one length that ``parts`` divides.

    They start as the parts of the smallest vec_ids, so there are no more entries than
    vectors. Each round moves every entry to the mean of the parts nearest to it, rounded
    down; an entry that no part is nearest to stays.
    """
    first = [r["vector"] for r in vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        cells = vectors.select("vector").mapInArrow(_sums(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        count = total[:, :, :1]
        books = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id and label of each row of ``vectors``, its code (two hex digits per part) and
    error, the squared distance between the vector and what its code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{e:02x}" for e in range(books.shape[1])], object)
        for batch in batches:
            at, error = _assign(_matrix(batch["vector"]), books)
            code = digits[at].sum(axis=1) if len(at) else []
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(code, pa.string()), pa.array(error.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, CODED)


def whole_number_vectors(embeddings: DataFrame, scale: float = 4096.0) -> DataFrame:
    """vec_id, label and the components times ``scale``, rounded down. Rows whose vector is
    null, empty or holds null or non-finite components are left out."""
    component = lambda x: F.floor(F.lit(scale) * x.cast("double"))
    return embeddings.where(whole_vector("embedding")).select("vec_id", "label", F.transform("embedding", component).alias("vector"))


def with_group_totals(df: DataFrame, group: str, value: str, name: str, most: int = 1_000_000) -> DataFrame:
    """Add the sum of ``value`` over the rows of equal ``group``, nulls being one group. The
    sums are broadcast when they are counted to be at most ``most``."""
    sums = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    sums = F.broadcast(sums) if sums.limit(most + 1).count() <= most else sums
    return df.join(sums, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding: 8 parts, 16 entries each, 6 rounds; with the error
    summed per label and a hash of the codebooks. Repeated rows are coded one by one."""
    vectors = stage(whole_number_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "whole-number-vectors")
    books = fit_codebooks(vectors)
    coded = stage(encode(vectors, books), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_totals(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
