"""Mix sources to target weights by repeating documents.

Sources share ``factor`` times all words by weight. No source is taken more than
``most`` times: what it cannot give is shared among the others by weight, until no
target lies above its limit. A document of a source to be taken r times is emitted
floor(r) times, plus once more if a number hashed from its id falls below the
fraction of r, so reruns give the same mix and each source comes near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycling_weight(weights: tuple[float, ...]) -> Column:
    """Weights dealt in turn to the sources in code-point order, null last."""
    # One row per source passes here, not the documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*map(F.lit, weights)), F.pmod(place - 1, F.lit(len(weights))) + 1).cast("double")


def source_targets(sizes: DataFrame, factor: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    With sources ordered by how soon they reach their limit, the level at which the
    rest shares equally per weight is the highest that any cut of the order gives.
    """
    everything = Window.partitionBy()
    earlier = Window.orderBy("_reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    limit = F.lit(most) * F.col("source_size")
    left = F.lit(factor) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("_reach", limit / F.col("weight"))
        .withColumn("_level", left / weight)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everything)))
        .drop("_reach", "_level")
    )


def with_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), factor: float = 1.5, most: float = 2.0, seed: int = 0,
) -> DataFrame:
    """Add size, source_size, target and ``copies`` (how often to take it) to ``docs``.

    Needs doc_id, source and text; columns of the names added are replaced. Null is
    a source like any other, and texts without words count 0. Repeated rows are
    taken equally often.
    """
    sized = docs.drop("source_size", "target", "copies").withColumn("size", word_count())
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", cycling_weight(weights))
    targets = source_targets(sizes, factor, most).select(F.col("source").alias("_source"), "source_size", "target")
    few = targets.limit(10_001).count() <= 10_000
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        sized.join(F.broadcast(targets) if few else targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
        .drop("_source")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return (
        with_copies(docs.select("doc_id", "source", "text", row), **options)
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, weights 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
    )
