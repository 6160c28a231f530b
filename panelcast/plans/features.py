"""Turn the weekly panel into the modelling table.

Adds the label, lags, trailing statistics, growth, momentum and acceleration
in a few layered selects over one window (one shuffle on the artist), and
returns the ordered list of columns a model should use. The selection rules
are parameters; the defaults are the project's:

1. candidates: numeric columns other than the keys and the target (and the
   running total in cumulative mode, unless it is explicitly included);
2. candidates whose lower-cased name contains a lag keyword are lagged and get
   trailing means and stds;
3. candidates containing a growth keyword get one- and four-row growth;
4. features are the columns ending in a lag suffix or containing a feature
   marker, minus any whose name contains the target's name.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import windows as W
from panelcast.operators.filters import numeric_columns
from panelcast.spec import PanelSpec


@dataclass(frozen=True)
class FeatureConfig:
    target_col: str = "number_of_streams"
    cumulative_col: str = "cleaned_cumulative_spotify_streams"
    lags: tuple[int, ...] = (1, 2, 4)
    rolling_windows: tuple[int, ...] = (4, 8)
    min_periods_pct: float = 0.5
    use_cumulative: bool = True
    include_cumulative_features: bool = False
    lag_keywords: tuple[str, ...] = ("stream", "follower", "engagement", "ticket", "sales")
    growth_keywords: tuple[str, ...] = ("stream", "follower")
    markers: tuple[str, ...] = ("_roll", "_growth", "_momentum", "_acceleration")
    # 0: the label at the current row (growth mode) or the next running total
    # (cumulative mode); 1: the next row's growth, a true one-step forecast.
    horizon: int = 0

    @property
    def label(self) -> str:
        return f"{self.target_col}_target"


def _has(name: str, words) -> bool:
    low = name.lower()
    return any(w in low for w in words)


def engineer_features(
    panel: DataFrame, spec: PanelSpec, cfg: FeatureConfig = FeatureConfig(),
    keys: tuple[str, str] = ("artist_id", "week"),
) -> tuple[DataFrame, list[str]]:
    """The widened panel and its ordered feature names."""
    target, label = cfg.target_col, cfg.label
    cumulative = cfg.use_cumulative and cfg.cumulative_col in panel.columns
    exclude = [*keys, target]
    if cumulative and not cfg.include_cumulative_features:
        exclude.append(cfg.cumulative_col)
    candidates = numeric_columns(panel, exclude=exclude)
    # The rows of an artist are numbered once; over a hundred windows then sort by one column.
    panel = panel.withColumn("_place", F.row_number().over(spec.window()))
    spec = replace(spec, order=("_place",))

    if cumulative:
        df = W.add_next_value(panel, spec, cfg.cumulative_col, label)
    elif cfg.horizon == 0:
        df = W.add_growth(panel, spec, [target], (1,), name=label)
    else:
        staged = W.add_growth(panel, spec, [target], (1,), name="__g")
        df = W.add_next_value(staged, spec, "__g", label, cfg.horizon).drop("__g")

    lagged = [c for c in candidates if _has(c, cfg.lag_keywords)]
    if lagged:
        df = W.add_lags(df, spec, lagged, cfg.lags)
        df = W.add_rolling(df, spec, lagged, cfg.rolling_windows,
                           min_periods_pct=cfg.min_periods_pct)
    growth = [c for c in candidates if _has(c, cfg.growth_keywords)]
    if growth:
        df = W.add_growth(df, spec, growth, (1, 4), name="{col}_growth_{p}w")
    if target in df.columns:
        df = W.add_momentum(df, spec, target)
        df = W.add_acceleration(df, spec, target)

    df = df.drop("_place")
    suffixes = tuple(f"_lag{k}" for k in cfg.lags)
    names = [
        c for c in df.columns
        if (c.endswith(suffixes) or any(m in c for m in cfg.markers)) and target not in c
    ]
    return df, names


def with_label_cast(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(label, F.col(label).cast("double"))
