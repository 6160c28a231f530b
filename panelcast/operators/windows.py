"""Per-entity window features: running totals, lags, trailing statistics, growth.

Every function keeps one row per input row and evaluates over ``spec``'s
window, so all of them share one shuffle on the entity and one sort; stacking
several adds window operators, not exchanges. Frames count rows (no calendar
densification).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import clip, log_growth, ratio_growth
from panelcast.spec import PanelSpec

GROWTH_CLIP = 10.0


def running_total(col: str, spec: PanelSpec) -> Column:
    """Sum of this and all earlier non-null values; NULL where this value is NULL."""
    return F.when(F.col(col).isNotNull(), F.sum(col).over(spec.running()))


def forward_filled(col: str, spec: PanelSpec) -> Column:
    """Latest non-null value at or before the row; NULL before the first."""
    return F.last(col, ignorenulls=True).over(spec.running())


def add_running_total(df: DataFrame, spec: PanelSpec, col: str, out: str) -> DataFrame:
    return df.select("*", running_total(col, spec).alias(out))


def add_lags(
    df: DataFrame, spec: PanelSpec, cols: Sequence[str], lags: Sequence[int] = (1, 2, 4),
    name: str = "{col}_lag{k}",
) -> DataFrame:
    """``{col}_lag{k}``: the value k rows earlier within the entity, NULL if none."""
    w = spec.window()
    new = [F.lag(c, k).over(w).alias(name.format(col=c, k=k)) for c in cols for k in lags]
    return df.select("*", *new)


def trailing(
    col: str, spec: PanelSpec, n: int, stat: str, min_periods_pct: float = 0.5,
) -> Column:
    """Mean or sample std of the non-null values among the n rows before this one.

    NULL when fewer than max(1, int(n * min_periods_pct)) of them are non-null.
    """
    frame = spec.preceding(n)
    need = max(1, int(n * min_periods_pct))
    agg = F.avg(col) if stat == "mean" else F.stddev_samp(col)
    return F.when(F.count(col).over(frame) >= need, agg.over(frame))


def add_rolling(
    df: DataFrame, spec: PanelSpec, cols: Sequence[str], windows: Sequence[int] = (4, 8),
    stats: Sequence[str] = ("mean", "std"), min_periods_pct: float = 0.5,
) -> DataFrame:
    """``{col}_roll{n}_{stat}`` over the n rows before the current one."""
    new = [
        trailing(c, spec, n, s, min_periods_pct).alias(f"{c}_roll{n}_{s}")
        for c in cols for n in windows for s in stats
    ]
    return df.select("*", *new)


def add_growth(
    df: DataFrame, spec: PanelSpec, cols: Sequence[str], periods: Sequence[int] = (1,),
    method: str = "pct_change", name: str = "{col}_growth_{p}", clip_to: float | None = GROWTH_CLIP,
) -> DataFrame:
    """Growth over p rows of each column.

    ``pct_change``: f[t] / f[t-p] - 1 with f forward-filled within the entity.
    ``log_diff``: ln(1 + x[t]) - ln(1 + x[t-p]) on raw values.
    Undefined or infinite values become NULL, then values are clipped to +-clip_to.
    """
    if method not in ("pct_change", "log_diff"):
        raise ValueError(f"unknown growth method {method!r}")
    w = spec.window()
    if method == "pct_change":
        tmp = {c: f"__ff_{c}" for c in cols}
        staged = df.select("*", *[forward_filled(c, spec).alias(tmp[c]) for c in cols])
        new = []
        for c in cols:
            for p in periods:
                g = ratio_growth(F.col(tmp[c]), F.lag(tmp[c], p).over(w))
                new.append((clip(g, -clip_to, clip_to) if clip_to else g)
                           .alias(name.format(col=c, p=p)))
        return staged.select(*df.columns, *new)
    new = []
    for c in cols:
        for p in periods:
            g = log_growth(F.col(c), F.lag(c, p).over(w))
            new.append((clip(g, -clip_to, clip_to) if clip_to else g).alias(name.format(col=c, p=p)))
    return df.select("*", *new)


def add_acceleration(
    df: DataFrame, spec: PanelSpec, col: str, out: str | None = None,
) -> DataFrame:
    """Change of the clipped one-row growth against the previous row."""
    out = out or f"{col}_acceleration"
    g = "__g1"
    staged = add_growth(df, spec, [col], (1,), name=g)
    accel = F.col(g) - F.lag(g, 1).over(spec.window())
    return staged.select(*df.columns, accel.alias(out))


def add_momentum(
    df: DataFrame, spec: PanelSpec, col: str, long_windows: Sequence[int] = (8, 12),
    short_window: int = 4, short_min: int = 2, name: str = "{col}_momentum_{n}w",
) -> DataFrame:
    """Short-minus-long trailing mean of the unclipped one-row growth.

    The short mean needs ``short_min`` values, a long mean over n rows needs n / 2.
    """
    u = "__u1"
    staged = add_growth(df, spec, [col], (1,), name=u, clip_to=None)

    def guarded_mean(n: int, need: int) -> Column:
        frame = spec.preceding(n)
        return F.when(F.count(u).over(frame) >= need, F.avg(u).over(frame))

    short = guarded_mean(short_window, short_min)
    new = [(short - guarded_mean(n, n // 2)).alias(name.format(col=col, n=n)) for n in long_windows]
    return staged.select(*df.columns, *new)


def add_next_value(df: DataFrame, spec: PanelSpec, col: str, out: str, steps: int = 1) -> DataFrame:
    """The value ``steps`` rows later within the entity; NULL at the entity's end."""
    return df.select("*", F.lead(col, steps).over(spec.window()).alias(out))
