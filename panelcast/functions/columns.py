"""Null-safe column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week_key(date: str | Column) -> Column:
    """ISO week-year, '-W', two-digit ISO week ('2021-01-03' -> '2020-W53').

    NULL when the date is NULL; never a partial text.
    """
    d = col_(date)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (greatest/least alone would skip it)."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def ratio_growth(cur: str | Column, prev: str | Column) -> Column:
    """cur / prev - 1, NULL when either side is NULL or prev is 0."""
    return F.try_divide(col_(cur).cast("double"), col_(prev).cast("double")) - F.lit(1.0)


def log_growth(cur: str | Column, prev: str | Column) -> Column:
    """ln(1 + cur) - ln(1 + prev), NULL where either logarithm is undefined."""
    c, p = col_(cur).cast("double"), col_(prev).cast("double")
    return F.when((c > -1) & (p > -1), F.log1p(c) - F.log1p(p))


def equals_ignore_case(c: str | Column, value: str) -> Column:
    """Lower-cased equality; white space counts and NULL never matches."""
    return F.lower(col_(c)) == F.lit(value.lower())


def r2_from_sums(n: Column, sse: Column, sst: Column) -> Column:
    """R-squared with the guards the reports use.

    NULL below two rows; 1 when both sums are 0; 0 when only the spread is 0.
    """
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when((sst == 0) & (sse == 0), F.lit(1.0))
        .when(sst == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - sse / sst)
    )
