"""How a panel is keyed and ordered.

Spark rows carry no order, so every per-entity calculation names its order
explicitly: rows of one entity sorted ascending by ``order`` with NULLs first.
Lags and rolling frames count rows, not calendar weeks; gaps are not filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    entity: str = "artist_id"
    period: str = "week"
    order: tuple[str, ...] = ("week",)

    def window(self) -> WindowSpec:
        return Window.partitionBy(self.entity).orderBy(
            *[F.col(c).asc_nulls_first() for c in self.order]
        )

    def running(self) -> WindowSpec:
        """This row and every earlier row of the entity."""
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def preceding(self, n: int) -> WindowSpec:
        """The n rows before this one, excluding it."""
        return self.window().rowsBetween(-n, -1)

    def whole(self) -> WindowSpec:
        """Every row of the entity, in no particular order."""
        return Window.partitionBy(self.entity)


# A plays series: one artist's rows by start date, then plays (NULLs first).
SERIES = PanelSpec(order=("week_start_date", "number_of_streams"))
# The aligned panel: one artist's rows by ISO week text, then plays.
PANEL = PanelSpec(order=("week", "number_of_streams"))
