"""From raw documents to packed training batches.

Toxic documents go, repeated lines are cut from the later documents, one document of
each near-duplicate group stays, sources are repeated to their target weights, and
the result is packed into batches of like length. Each stage is written below the
shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack
from panelcast.llm.repeated_lines import without_repeated_lines
from panelcast.llm.tables import stage
from panelcast.llm.toxicity import fit_toxicity, held_out, score_toxicity


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, with underscores before it as long as ``docs`` has such a column."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.3; labels of the held-out quarter are not learnt from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    score = _unused("toxicity", docs)
    return score_toxicity(docs, fit_toxicity(docs, labels), score).where(F.col(score) < 0.3).drop(score)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without blocks that an earlier document holds; those left empty by it go."""
    cut = without_repeated_lines(docs).where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares 80 percent of its word shingles,
    and all that are in none."""
    kept = near_duplicates(docs, percent=80, bands=30).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that their sources come near their target weights."""
    return mix_sources(docs)


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the batch each belongs to."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", weigh_sources),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
