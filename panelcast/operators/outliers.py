"""Label outlier treatment: remove, winsorize, log-transform.

Each needs one or two global statistics; they come back as a one-row result
and enter the plan as literals, so the rows themselves never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import clip
from panelcast.functions.quantiles import approx_quantiles, exact_quantiles

METHODS = ("none", "remove", "winsorize", "log_transform")


def remove_outliers(df: DataFrame, label: str, threshold: float = 3.0) -> DataFrame:
    """Rows with |label - mean| / sample std < threshold; none if std is 0 or undefined."""
    row = df.agg(F.avg(label).alias("m"), F.stddev_samp(label).alias("s")).first()
    if row["s"] is None or row["s"] == 0 or row["s"] != row["s"]:
        return df.where(F.lit(False))
    return df.where(F.abs(F.col(label) - F.lit(row["m"])) / F.lit(row["s"]) < F.lit(threshold))


def winsorize(
    df: DataFrame, label: str, out: str, lower: float = 0.01, upper: float = 0.99,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """``out`` = label clipped to its lower and upper percentiles, as a double."""
    if approx_accuracy:
        lo, hi = approx_quantiles(df, [label], [lower, upper], accuracy=approx_accuracy)[label]
    else:
        lo, hi = exact_quantiles(df, [label], [lower, upper])[label]
    x = F.col(label).cast("double")
    if lo is None:
        return df.withColumn(out, x)
    return df.withColumn(out, clip(x, lo, hi))


def log_transform(df: DataFrame, label: str, out: str) -> DataFrame:
    """ln(1 + label) when the minimum is positive, else shifted by |min| + 1 first."""
    m = df.agg(F.min(label).alias("m")).first()["m"]
    x = F.col(label).cast("double")
    if m is None or m > 0:
        return df.withColumn(out, F.log1p(x))
    return df.withColumn(out, F.log1p(x + F.lit(float(abs(m)) + 1.0)))


def treat_outliers(df: DataFrame, label: str, out: str, method: str = "log_transform",
                   threshold: float = 3.0) -> DataFrame:
    """Apply one method; ``out`` holds the treated label as a double."""
    if method == "none":
        return df.withColumn(out, F.col(label).cast("double"))
    if method == "remove":
        return remove_outliers(df, label, threshold).withColumn(out, F.col(label).cast("double"))
    if method == "winsorize":
        return winsorize(df, label, out)
    if method == "log_transform":
        return log_transform(df, label, out)
    raise ValueError(f"unknown outlier method {method!r}; expected one of {METHODS}")
