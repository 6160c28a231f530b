"""Global row positions without funnelling rows through one partition.

The rows are range-partitioned on the order keys and sorted inside each
partition, then stored so the partition boundaries are fixed. Counting the
rows of each partition gives a tiny table (one row per partition) whose prefix
sums are broadcast back as offsets; a row's position is its partition's offset
plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import col_
from panelcast.session import run_dir, shared_dir


def with_row_position(
    df: DataFrame, order: list[str | Column], name: str = "row_pos", in_order: bool = True,
) -> DataFrame:
    """Add a 0-based position in ascending ``order`` (NULLs first). Rows stay ordered if
    ``in_order``; otherwise they are stored by column, and later passes read only what they need."""
    spark = df.sparkSession
    shared_dir(spark)
    keys = [col_(c) for c in order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if in_order:
        ranged = ranged.checkpoint(eager=True)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    if not in_order:
        path = run_dir(spark, "positions")
        tagged.write.parquet(path)
        tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    off = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    placed = (
        tagged.join(F.broadcast(off), "_pid")
        .withColumn(name, F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )
    return placed.sortWithinPartitions(name) if in_order else placed


PART_ROWS = 500_000


def spread(df: DataFrame, keys: list[str], size: int | None = None) -> DataFrame:
    """Deal ``df`` out by ``keys`` to parts of about ``PART_ROWS`` rows, so that what a task holds
    does not grow with the table. ``size`` is the number of rows, if known; a table of one such
    part stays as it is."""
    parts = -(-(df.count() if size is None else size) // PART_ROWS)
    return df.repartition(parts, *keys) if parts > 1 else df
