"""Render logged conversations as chat transcripts, without logged beginnings of them.

Services often log a conversation again after every turn. A rolling hash over the
turns names every beginning of every conversation; a conversation whose own hash
is also a beginning of a longer one is dropped by an anti-join, and of equal
conversations the smallest id stays. Texts are only touched for what is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turn_hash(seed: int) -> Column:
    """Of a turn at its place; null and empty values differ."""
    return F.xxhash64(
        F.lit(seed), "place", F.col("role").isNull(), F.coalesce("role", F.lit("")),
        F.col("text").isNull(), F.coalesce("text", F.lit("")),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of each conversation of ``turns`` (conv_id, turn, role, text)
    that no longer one begins with; of equal ones, the smallest conv_id.

    Turns follow each other by turn, role and text, nulls first; a repeated row is a
    repeated turn. Rows without conv_id belong to no conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begun = (
        turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
        .withColumn("place", F.row_number().over(order))
        .select("conv_id", "place", _turn_hash(1).alias("a"), _turn_hash(2).alias("b"))
        .select(
            "conv_id", "place", F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"),
            F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNotNull().alias("goes_on"),
        )
    )
    beginnings = begun.where("goes_on").select("place", "a", "b").distinct()
    return (
        begun.where("not goes_on").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
        .join(beginnings, ["place", "a", "b"], "left_anti")
        .select("conv_id", F.col("place").alias("n_turns"))
    )


def render(turns: DataFrame) -> DataFrame:
    """One transcript per conv_id, with a marked head and end for every turn.

    A null role reads 'unknown', a null text is empty, and marks that a text holds
    are broken up so that they cannot pass for turns.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    said = lambda t: F.concat(
        F.lit(START), safe(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"),
        safe(F.coalesce(t["text"], F.lit(""))), F.lit(f"{END}\n"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(ordered, said), "").alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and text of every conversation worth keeping."""
    kept = maximal_conversations(turns)
    return render(turns.join(kept, "conv_id", "left_semi")).join(kept, "conv_id").select("conv_id", "n_turns", "text")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts of the whole conversations table."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
