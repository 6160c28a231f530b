"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from panelcast.functions.columns import equals_ignore_case


def filter_platform(df: DataFrame, value: str, column: str = "platform_name") -> DataFrame:
    """Rows whose ``column`` lower-cased equals ``value``; all rows if the column is absent."""
    if column not in df.columns:
        return df
    return df.where(equals_ignore_case(column, value))


def select_available(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, in wanted order; missing ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in skip
    ]


def complete_cases(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
) -> DataFrame:
    """Keys, features and label of rows where no feature and not the label is NULL or NaN."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is not in the frame")
    return df.select(*keys, *features, label).dropna(subset=[*features, label])
