"""Grouped aggregations, set operations and one-row summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.functions.positions import spread
from panelcast.functions.quantiles import exact_quantiles
from panelcast.operators.filters import numeric_columns


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column one frame lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_sources_sum(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: sum of every numeric column, NULLs ignored, 0 when all are NULL.

    Text and date columns are dropped. Partial sums are combined map-side.
    """
    keys = list(keys)
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=keys)
    return df.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) for c in cols]
    )


def dedupe_keys(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row per key under an explicit order (NULLs placed by the order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def distinct_count_per_key(
    df: DataFrame, keys: Sequence[str], col: str, out: str, approx_rsd: float | None = None, size: int | None = None,
) -> DataFrame:
    """Distinct non-null values of ``col`` per key (0 when all are NULL).

    Exact counting holds every (key, value) pair of a task in memory, so large tables are
    first dealt out by key to parts of bounded size (``size`` is the number of rows, if
    known); ``approx_rsd`` switches to a HyperLogLog++ sketch.
    """
    if approx_rsd is not None:
        return df.groupBy(*keys).agg(F.approx_count_distinct(col, approx_rsd).alias(out))
    return spread(df, list(keys), size).groupBy(*keys).agg(F.count_distinct(col).alias(out))


def dataset_summary(df: DataFrame, entity: str = "artist_id", period: str = "week") -> DataFrame:
    """Rows, distinct entities and periods, first and last period (text order)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(entity).alias("n_artists"),
        F.count_distinct(period).alias("n_weeks"),
        F.min(period).alias("first_week"),
        F.max(period).alias("last_week"),
    )


def missing_profile(df: DataFrame, total_row: str | None = None) -> DataFrame:
    """Per column: values that are NULL (or NaN for floats) and their share in percent.

    One aggregation pass computes every count; the result is unpivoted to one
    row per column. ``total_row`` adds a row with the sum over all cells.
    """
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str):
        cond = F.col(c).isNull() | F.isnan(c) if c in float_cols else F.col(c).isNull()
        return F.count_if(cond)

    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("__n"), *[missing(c).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = stats.select(
        "__n",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ])).alias("p"),
    ).select("__n", "p.column_name", "p.missing")
    out = rows.select(
        "column_name", "missing",
        F.try_divide(F.col("missing") * 100.0, F.col("__n").cast("double")).alias("missing_pct"),
    )
    if total_row:
        total = rows.groupBy().agg(F.sum("missing").alias("missing"), F.first("__n").alias("__n"))
        out = out.unionByName(total.select(
            F.lit(total_row).alias("column_name"), F.col("missing").cast("bigint").alias("missing"),
            F.try_divide(F.col("missing") * 100.0, (F.col("__n") * len(cols)).cast("double"))
            .alias("missing_pct"),
        ))
    return out


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    Moments come from one aggregation; quartiles from ``exact_quantiles``.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    moments = df.agg(*[
        F.struct(
            F.count(nan_to_null(c)).alias("n"), F.avg(nan_to_null(c)).alias("mean"),
            F.stddev_samp(nan_to_null(c)).alias("std"),
            F.min(nan_to_null(c)).cast("double").alias("min"),
            F.max(nan_to_null(c)).cast("double").alias("max"),
        ).alias(f"s{i}") for i, c in enumerate(cols)
    ]).first()
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        s = moments[f"s{i}"]
        q = quart[c]
        rows.append((c, s["n"], s["mean"], s["std"], s["min"], q[0], q[1], q[2], s["max"]))
    return spark.createDataFrame(
        rows,
        "column_name string, n bigint, mean double, std double, min double, p25 double, "
        "p50 double, p75 double, max double",
    )


def key_overlap(
    left: DataFrame, right: DataFrame, entity: str = "artist_id", period: str = "week",
) -> DataFrame:
    """Distinct entities and periods in each side and in both (NULLs never count).

    Each key set is a full outer join of the two distinct key lists, counted
    in one aggregation; the two one-row results are stacked and folded.
    """
    def shared(c: str, names: tuple[str, str, str]) -> DataFrame:
        lk = left.select(c).where(F.col(c).isNotNull()).distinct().withColumn("__l", F.lit(1))
        rk = right.select(c).where(F.col(c).isNotNull()).distinct().withColumn("__r", F.lit(1))
        both = lk.join(rk, c, "full")
        return both.agg(
            F.count("__l").alias(names[0]), F.count("__r").alias(names[1]),
            F.count_if(F.col("__l").isNotNull() & F.col("__r").isNotNull()).alias(names[2]),
        )

    out = ["plays_artists", "ticket_artists", "shared_artists", "plays_weeks", "ticket_weeks", "shared_weeks"]
    stacked = shared(entity, tuple(out[:3])).unionByName(
        shared(period, tuple(out[3:])), allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in out])


def join_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, rows with any of ``columns`` non-null, and that share in percent."""
    any_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(any_value).alias("covered")).select(
        "n_rows", "covered",
        F.try_divide(F.col("covered") * 100.0, F.col("n_rows").cast("double")).alias("covered_pct"),
    )


def top_entities(
    df: DataFrame, metric: str, n: int = 100, min_rows: int = 20, entity: str = "artist_id",
) -> DataFrame:
    """The n entities with the largest summed metric among those with >= min_rows rows.

    Ties go to the smaller entity id. Runs as a partial aggregation plus a
    bounded top-k (no global sort of all entities).
    """
    per = df.groupBy(entity).agg(
        F.coalesce(F.sum(metric), F.lit(0).cast("bigint")).alias("total_streams"),
        F.count(F.lit(1)).alias("n_rows"),
    ).where(F.col("n_rows") >= min_rows)
    top = per.orderBy(F.desc("total_streams"), F.asc(entity)).limit(n)
    # At most n rows remain, so this ranking window runs on a bounded table.
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_streams"), F.asc(entity))).cast("int")
    )


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) rows, each input row at most once.

    Rows are ranked by a seeded hash of their content, ties by the columns
    themselves, and the n smallest win: a bounded top-k that gives the same
    rows for any partitioning or input order (identical rows are interchangeable).
    """
    if df.count() <= n:
        return df
    cols = df.columns
    ranked = df.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    return ranked.orderBy("__h", *cols).limit(n).drop("__h")
