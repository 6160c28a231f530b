"""Time-ordered splits, expanding folds and a train-fitted standard scaler."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.positions import with_row_position


def temporal_split(
    df: DataFrame, order: Sequence[str | Column], test_size: float = 0.2, in_order: bool = True,
) -> DataFrame:
    """Add ``row_pos`` in ``order`` and ``split``: the first int(n * (1 - test_size))
    positions are 'train', the rest 'test'. One period may fall on both sides.
    Without ``in_order``, rows come in any order and are faster to read again."""
    ranked = with_row_position(df, list(order), in_order=in_order)
    n = ranked.count()
    cut = int(n * (1 - test_size))
    return ranked.withColumn(
        "split", F.when(F.col("row_pos") < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    )


def fold_bounds(n: int, k: int) -> list[tuple[int, int]]:
    """Validation block [start, end) of each of k expanding folds over n positions."""
    s = n // (k + 1)
    return [(n - (k - i) * s, n - (k - i) * s + s) for i in range(k)]


def time_series_folds(train: DataFrame, k: int = 5, pos: str = "row_pos") -> DataFrame:
    """One row per (fold, training row used): role 'train' before the fold's
    validation block, 'validate' inside it. Positions are 0..n-1."""
    n = train.count()
    bounds = fold_bounds(n, k)
    starts = F.array(*[F.lit(b[0]) for b in bounds])
    ends = F.array(*[F.lit(b[1]) for b in bounds])
    folds = train.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start, end = F.element_at(starts, F.col("fold") + 1), F.element_at(ends, F.col("fold") + 1)
    return folds.where(F.col(pos) < end).select(
        "*", F.when(F.col(pos) < start, F.lit("train")).otherwise(F.lit("validate")).alias("role")
    ).withColumn("fold", F.col("fold").cast("int"))


def fit_standard_scaler(
    train: DataFrame, cols: Sequence[str], suffix: str = "_s",
) -> SQLTransformer:
    """A pipeline stage adding ``{col}{suffix}`` = (x - mean) / std, with mean and
    population std from ``train`` (a zero std becomes 1). The statistics are
    baked into the stage, so it is saved and reloaded with the model."""
    cols = list(cols)
    row = train.agg(*[
        F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(f"c{i}") for i, c in enumerate(cols)
    ]).first()
    exprs = []
    for i, c in enumerate(cols):
        m = row[f"c{i}"]["m"] or 0.0
        s = row[f"c{i}"]["s"]
        s = 1.0 if not s else s
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r}D)) / ({s!r}D) AS `{c}{suffix}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fold_predictions(
    train: DataFrame, fit: Callable[[DataFrame], object], score: Callable[[object, DataFrame], DataFrame],
    k: int = 5, pos: str = "row_pos", parallelism: int = 4, pool: Executor | None = None,
) -> DataFrame:
    """Validation predictions of a fresh model per expanding fold, tagged ``fold``.

    Folds are fitted concurrently from driver threads (each fit is itself a
    distributed MLlib job), as CrossValidator(parallelism=...) does. Folds of
    several models can share one ``pool``; the largest training set goes first.
    """
    n = train.count()

    def one(i_bounds):
        i, (start, end) = i_bounds
        model = fit(train.where(F.col(pos) < start))
        val = train.where((F.col(pos) >= start) & (F.col(pos) < end))
        return score(model, val).withColumn("fold", F.lit(i).cast("int"))

    folds = list(enumerate(fold_bounds(n, k)))[::-1]
    with nullcontext(pool) if pool else ThreadPoolExecutor(max(1, parallelism)) as threads:
        parts = list(threads.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
