"""Jobs over one artist's weekly plays series: running totals, lags, trailing
statistics, growth, momentum and labels.

The series is the Spotify rows of the plays feed (NULL keys dropped), each
artist ordered by start date, then plays with NULLs first. Every job shuffles
once on the artist; all window columns share that shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import windows as W
from panelcast.plans.loading import join_period_facts, load_stream_weeks
from panelcast.spec import SERIES, PanelSpec

PLAYS = "number_of_streams"
# join_period_facts rows: week text, then plays and following with NULLs first.
PLAYS_AND_FOLLOWING = PanelSpec(order=("week", "number_of_streams", "max_following"))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream_weeks(spark, data_dir)


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running plays total per artist; NULL where the week's plays are NULL."""
    s = series(spark, data_dir)
    return s.select("artist_id", "week", PLAYS, W.running_total(PLAYS, SERIES).alias("cum_streams"))


def lag_features(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 2, 4)) -> DataFrame:
    """Plays and following of the 1st, 2nd and 4th earlier row of the same artist."""
    rows = join_period_facts(spark, data_dir)
    return W.add_lags(rows, PLAYS_AND_FOLLOWING, [PLAYS, "max_following"], lags)


def rolling_mean(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (4, 8)) -> DataFrame:
    """Trailing mean of plays over the previous 4 and 8 rows (at least half non-null)."""
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    out = W.add_rolling(s, SERIES, [PLAYS], windows, ("mean",))
    return out.drop("week_start_date")


def rolling_std(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (4, 8)) -> DataFrame:
    """Trailing sample std of plays over the previous 4 and 8 rows."""
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    out = W.add_rolling(s, SERIES, [PLAYS], windows, ("std",))
    return out.drop("week_start_date")


def _series_growth(spark: SparkSession, data_dir: str, method: str, out: str = "growth") -> DataFrame:
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    g = W.add_growth(s, SERIES, [PLAYS], (1,), method=method, name=out)
    return g.select("artist_id", "week", PLAYS, out)


def growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row growth of forward-filled plays, NULL where undefined, clipped to +-10."""
    return _series_growth(spark, data_dir, "pct_change")


def growth_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + plays) minus the previous row's, unfilled, clipped to +-10."""
    return _series_growth(spark, data_dir, "log_diff")


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and four-row growth of forward-filled plays and following."""
    rows = join_period_facts(spark, data_dir)
    g = W.add_growth(rows, PLAYS_AND_FOLLOWING, [PLAYS, "max_following"], (1, 4), name="{col}_growth_{p}w")
    return g.select(
        "artist_id", "week", f"{PLAYS}_growth_1w", f"{PLAYS}_growth_4w",
        "max_following_growth_1w", "max_following_growth_4w",
    )


def acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the clipped one-row plays growth from the previous row."""
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    return W.add_acceleration(s, SERIES, PLAYS).drop("week_start_date")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short (4-row) minus long (8- and 12-row) trailing mean of unclipped plays growth."""
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    return W.add_momentum(s, SERIES, PLAYS, (8, 12)).drop("week_start_date")


def growth_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default label: clipped one-row growth of forward-filled plays at the current row."""
    return _series_growth(spark, data_dir, "pct_change", out=f"{PLAYS}_target")


def cumulative_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative label: the next row's running plays total of the same artist."""
    s = series(spark, data_dir)
    out = W.add_next_value(s, SERIES, "cleaned_cumulative_spotify_streams", f"{PLAYS}_target")
    return out.select("artist_id", "week", "cleaned_cumulative_spotify_streams", f"{PLAYS}_target")


def next_week_growth_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A true one-step-ahead table: lagged plays and current growth as features,
    the next row's growth as the label (NULL at the artist's last row)."""
    s = series(spark, data_dir).select("artist_id", "week", "week_start_date", PLAYS)
    s = W.add_lags(s, SERIES, [PLAYS], (1, 2, 4), name="lag{k}")
    s = W.add_growth(s, SERIES, [PLAYS], (1,), name="growth_now")
    s = W.add_next_value(s, SERIES, "growth_now", "label_next")
    return s.select("artist_id", "week", "lag1", "lag2", "lag4", "growth_now", "label_next")
