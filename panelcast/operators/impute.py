"""Missing-value repair: entity mean, zero, forward fill, then a column median.

Medians are taken over the already filled column. The filled frame is
checkpointed first, so the window shuffle runs once however many statistics
passes follow, and the medians come from ``exact_quantiles`` (or a bounded
sketch when ``approx_accuracy`` is given) - never from one gathered column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.functions.quantiles import approx_quantiles, exact_quantiles
from panelcast.session import shared_dir
from panelcast.spec import PanelSpec


DIRECT_ROWS = 50_000  # rows of a block whose medians one aggregation may hold


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _replace(df: DataFrame, new: dict) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def fill_group_mean(
    df: DataFrame, entity: str | list[str], cols: Sequence[str], fit_on: Column | None = None,
) -> DataFrame:
    """NULL replaced by the mean of the entity's non-null values (repeats count), taken
    over the rows where ``fit_on`` holds, if given.

    Means come from a grouped aggregation (partial sums map-side, one row per
    entity) joined back on the entity, so a hot entity is never one task's
    whole window; AQE can split a skewed join partition.
    """
    if not cols:
        return df
    known = df if fit_on is None else df.where(fit_on)
    keys = [entity] if isinstance(entity, str) else entity
    means = known.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(cols)])
    joined = df.join(means, keys, "left")
    new = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{i}")) for i, c in enumerate(cols)}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def fill_forward(df: DataFrame, spec: PanelSpec, cols: Sequence[str]) -> DataFrame:
    """NULL replaced by the latest earlier non-null value of the same entity."""
    run = spec.running()
    return _replace(df, {
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(run)).cast("double") for c in cols
    })


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL replaced by 0, type kept."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def column_medians(
    df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None,
) -> dict[str, float | None]:
    """Median of each column (NULLs ignored); None for an all-NULL column."""
    cols = list(cols)
    if approx_accuracy:
        q = approx_quantiles(df, cols, [0.5], accuracy=approx_accuracy)
    else:
        q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def fill_median(
    df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None,
) -> DataFrame:
    """NULL replaced by the column's median; an all-NULL column stays NULL."""
    med = column_medians(df, cols, approx_accuracy)
    return _replace(df, {
        c: F.coalesce(F.col(c), F.lit(med[c]).cast("double")) for c in cols if med[c] is not None
    })


def fill_median_by_block(
    df: DataFrame, cols: Sequence[str], block: str, blocks: int, fit_on: Column,
) -> DataFrame:
    """NULL replaced by the column's median over the rows of the same ``block`` (numbered
    from 0) where ``fit_on`` holds; without such values it stays NULL."""
    known = df.where(fit_on)
    largest = known.groupBy(block).count().agg(F.max("count")).first()[0] or 0
    found: dict[tuple[int, str], float | None] = {}
    if largest <= DIRECT_ROWS:
        medians = known.groupBy(block).agg(*[F.median(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols])
        found = {(row[block], c): row[c] for row in medians.collect() for c in cols}
    else:
        for b in range(blocks):
            found |= {(b, c): m for c, m in column_medians(known.where(F.col(block) == b), cols).items()}

    def median(c: str) -> Column:
        return F.element_at(F.array(*[F.lit(found.get((b, c))).cast("double") for b in range(blocks)]), F.col(block) + 1)

    return _replace(df, {c: F.coalesce(F.col(c), median(c)) for c in cols})


def count_missing(df: DataFrame, cols: Sequence[str]) -> int:
    """NULL (or NaN) cells over ``cols`` across all rows."""
    if not cols:
        return 0
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    terms = [
        F.count_if(F.col(c).isNull() | (F.isnan(c) if c in floats else F.lit(False))) for c in cols
    ]
    return int(df.agg(sum(terms[1:], terms[0]).alias("m")).first()["m"])


def smart_impute(
    df: DataFrame, spec: PanelSpec, group_mean: Sequence[str], zero: Sequence[str],
    forward: Sequence[str], approx_accuracy: int | None = None, count: bool = True,
) -> tuple[DataFrame, int | None, int | None]:
    """The per-column repair map; absent columns are skipped.

    Returns the repaired frame and (when ``count``) the missing-cell totals
    over the mapped columns before and after repair.
    """
    present = set(df.columns)
    gm = [c for c in group_mean if c in present]
    zc = [c for c in zero if c in present]
    ff = [c for c in forward if c in present]
    mapped = gm + zc + ff
    before = count_missing(df, mapped) if count else None
    filled = fill_zero(fill_forward(fill_group_mean(df, spec.entity, gm), spec, ff), zc)
    filled = materialize(filled)
    repaired = fill_median(filled, gm + ff, approx_accuracy)
    if not count:
        return repaired, None, None
    repaired = materialize(repaired)
    return repaired, before, count_missing(repaired, mapped)
