"""Quantiles over columns of any size.

``exact_quantiles`` returns the NumPy-default (linear) quantile: the value at
0-based position q * (n - 1), interpolated between its two neighbouring order
statistics. It never gathers a column in one place. Each round narrows every
wanted rank to a value bracket with ``percentile_approx`` (bounded sketches,
merged map-side), checks the bracket with exact counts, and only when a bracket
holds at most ``max_collect`` rows pulls its value histogram to the driver.
Rows equal to a bracket's ends are counted apart: the rank is either theirs, or
the next round works strictly between them. So every round shrinks the bracket,
also where one value fills half the column.

A column with at most ``max_collect`` non-null values is answered by Spark's
exact ``percentile`` in one aggregation (its value map is bounded by that
count); only larger columns take the bracket rounds.

``approx_quantiles`` is the one-pass sketch alone, for callers that accept a
stated rank error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null


@dataclass
class _Target:
    column: str
    rank: int  # 0-based rank inside the current bracket
    size: int  # non-null rows inside the current bracket
    lo: object = None  # current bracket, exclusive; None = whole column
    hi: object = None
    value: object = None
    done: bool = False


def _in_bracket(t: _Target):
    c = F.col(t.column)
    cond = c.isNotNull()
    if t.lo is not None:
        cond = cond & (c > F.lit(t.lo)) & (c < F.lit(t.hi))
    return cond


def _order_statistics(
    df: DataFrame, wanted: dict[str, dict[int, int]], accuracy: int, max_collect: int,
) -> dict[tuple[str, int], object]:
    """Values at the wanted 0-based ranks; ``wanted[col] = {rank: n}``."""
    targets = [
        _Target(c, r, n) for c, ranks in wanted.items() for r, n in sorted(ranks.items())
    ]
    while open_ := [t for t in targets if not t.done]:
        # Pass 1: candidate brackets from the bounded sketch (skipped while every
        # open bracket is already small enough to gather).
        if any(t.size > max_collect for t in open_):
            aggs = []
            for i, t in enumerate(open_):
                slack = 2.0 * t.size / accuracy + 1
                p_lo = min(1.0, max(0.0, (t.rank - slack) / t.size))
                p_hi = min(1.0, max(0.0, (t.rank + 1 + slack) / t.size))
                x = F.when(_in_bracket(t), F.col(t.column))
                aggs.append(F.percentile_approx(x, [p_lo, p_hi], accuracy).alias(f"b{i}"))
                aggs.append(F.min(x).alias(f"mn{i}"))
                aggs.append(F.max(x).alias(f"mx{i}"))
            row = df.agg(*aggs).first()
            brackets = []
            for i, t in enumerate(open_):
                lo, hi = row[f"b{i}"]
                brackets.append((lo, hi, row[f"mn{i}"], row[f"mx{i}"]))
            # Pass 2: exact counts below and inside each bracket.
            aggs = []
            for i, (t, (lo, hi, _, _)) in enumerate(zip(open_, brackets)):
                c = F.col(t.column)
                base = _in_bracket(t)
                aggs.append(F.count_if(base & (c < F.lit(lo))).alias(f"below{i}"))
                aggs.append(F.count_if(base & (c >= F.lit(lo)) & (c <= F.lit(hi))).alias(f"in{i}"))
                for end, v in (("lo", lo), ("hi", hi), ("mn", brackets[i][2]), ("mx", brackets[i][3])):
                    aggs.append(F.count_if(base & (c == F.lit(v))).alias(f"at_{end}{i}"))
            row = df.agg(*aggs).first()
            for i, (t, (lo, hi, mn, mx)) in enumerate(zip(open_, brackets)):
                below, inside = row[f"below{i}"], row[f"in{i}"]
                at_lo, at_hi = row[f"at_lo{i}"], row[f"at_hi{i}"]
                if not (below <= t.rank < below + inside):
                    # The sketch missed (never expected); fall back to the full bracket.
                    lo, hi, below, inside = mn, mx, 0, t.size
                    at_lo, at_hi = row[f"at_mn{i}"], row[f"at_mx{i}"]
                if t.rank < below + at_lo:
                    t.value, t.done = lo, True
                elif t.rank >= below + inside - at_hi:
                    t.value, t.done = hi, True
                else:
                    t.lo, t.hi = lo, hi
                    t.rank, t.size = t.rank - below - at_lo, inside - at_lo - at_hi
        # Pass 3: histograms of brackets small enough to gather.
        ready = [t for t in targets if not t.done and t.size <= max_collect]
        if ready:
            # One shuffle for all targets: each row lists the brackets it falls in.
            tagged = F.filter(
                F.array(*[
                    F.when(_in_bracket(t), F.struct(F.lit(i).alias("t"), F.col(t.column).cast("double").alias("v")))
                    for i, t in enumerate(ready)
                ]),
                lambda x: x.isNotNull(),
            )
            hist = (
                df.select(F.explode(tagged).alias("h"))
                .groupBy(F.col("h.t").alias("t"), F.col("h.v").alias("v")).count()
            )
            by_target: dict[int, list] = {}
            for r in hist.collect():
                by_target.setdefault(r["t"], []).append((r["v"], r["count"]))
            for i, t in enumerate(ready):
                seen = 0
                for v, cnt in sorted(by_target.get(i, [])):
                    seen += cnt
                    if seen > t.rank:
                        t.value = v
                        break
                t.done = True
    return {(t.column, r): t.value for t, r in zip(targets, _original_ranks(wanted))}


def _original_ranks(wanted: dict[str, dict[int, int]]) -> list[int]:
    return [r for c, ranks in wanted.items() for r in sorted(ranks)]


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], *, accuracy: int = 10_000,
    max_collect: int = 50_000, nan_as_null: bool = True,
) -> dict[str, list[float | None]]:
    """Exact linear-interpolated quantiles of each column; NULLs are ignored."""
    if not columns:
        return {}
    src = df.select(*[(nan_to_null(c) if nan_as_null else F.col(c)).alias(c) for c in columns])
    counts = src.agg(*[F.count(c).alias(c) for c in columns]).first()
    small = [c for c in columns if 0 < counts[c] <= max_collect]
    direct = {}
    if small:
        row = src.agg(*[F.percentile(c, list(probs)).alias(c) for c in small]).first()
        direct = {c: [float(v) for v in row[c]] for c in small}
    wanted: dict[str, dict[int, int]] = {}
    plan: dict[str, list[tuple[int, int, float] | None]] = {}
    for c in columns:
        n = counts[c]
        if c in direct:
            continue
        plan[c] = []
        for q in probs:
            if n == 0:
                plan[c].append(None)
                continue
            pos = q * (n - 1)
            i = int(math.floor(pos))
            j = min(i + 1, n - 1)
            plan[c].append((i, j, pos - i))
            wanted.setdefault(c, {})[i] = n
            wanted[c][j] = n
    stats = _order_statistics(src, wanted, accuracy, max_collect) if wanted else {}
    out: dict[str, list[float | None]] = dict(direct)
    for c in columns:
        if c in direct:
            continue
        vals = []
        for p in plan[c]:
            if p is None:
                vals.append(None)
                continue
            i, j, frac = p
            a, b = float(stats[(c, i)]), float(stats[(c, j)])
            vals.append(a + (b - a) * frac if frac else a)
        out[c] = vals
    return out


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], *, accuracy: int = 10_000,
) -> dict[str, list[float | None]]:
    """One-pass sketch quantiles; each value's rank is within n / accuracy of exact."""
    if not columns:
        return {}
    row = df.agg(
        *[F.percentile_approx(nan_to_null(c), list(probs), accuracy).alias(c) for c in columns]
    ).first()
    return {
        c: [None if v is None else float(v) for v in (row[c] or [None] * len(probs))]
        for c in columns
    }
