"""Equi-joins that align feeds on (entity, period) or on the entity alone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.positions import spread


def cohort_semi_join(df: DataFrame, cohort: DataFrame, entity: str = "artist_id") -> DataFrame:
    """Rows of ``df`` whose entity is in ``cohort``; never duplicates a row.

    The cohort is a bounded top-N list, so it is broadcast and every source is
    cut down next to its scan, before any shuffle.
    """
    ids = cohort.select(entity).distinct()
    return df.join(F.broadcast(ids), entity, "left_semi")


def join_period_facts(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("artist_id", "week"),
    suffix: str = "_right",
) -> DataFrame:
    """Left join on ``keys``; clashing right columns get ``suffix``; repeats fan out."""
    keys = list(keys)
    clash = {c: c + suffix for c in right.columns if c in left.columns and c not in keys}
    if clash:
        right = right.withColumnsRenamed(clash)
    return left.join(right, keys, "left")


def join_static_attributes(left: DataFrame, dim: DataFrame, entity: str = "artist_id") -> DataFrame:
    """Left join of an entity-level table on the entity alone; repeats fan out."""
    cols = [c for c in dim.columns if c != entity and c not in left.columns]
    return left.join(dim.select(entity, *cols), entity, "left")


def outer_join_all(frames: Sequence[DataFrame], keys: Sequence[str], size: int | None = None) -> DataFrame:
    """Full outer join of several frames on ``keys``: one row per key in any frame.

    A frame without the key leaves its columns NULL. Keys are coalesced. With ``size``, the
    most rows there can be, each task joins and sorts a part of bounded size.
    """
    keys = list(keys)
    dealt = lambda df: df if size is None else spread(df, keys, size)
    return reduce(lambda a, b: dealt(a).join(dealt(b), keys, "full"), frames)
