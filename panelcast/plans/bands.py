"""Next week's plays growth as a band: low, middle or high."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.quantiles import exact_quantiles
from panelcast.operators import models as M
from panelcast.operators import validation as V
from panelcast.operators.impute import materialize
from panelcast.operators.multinomial import class_probabilities, fit_classes
from panelcast.plans.forecasts import log_size
from panelcast.plans.series import next_week_growth_label

BANDS = ("low", "middle", "high")
LAGS = ["lag1", "lag2", "lag4"]
SCALED = [f"{c}_s" for c in (*LAGS, "growth_now")]


def banded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with scaled features, their split by week, and ``band`` from 0 to 2.
    Cut points and scale come from the training rows alone."""
    columns = [*LAGS, "growth_now", "label_next"]
    rows = next_week_growth_label(spark, data_dir).dropna(subset=columns)
    split = V.temporal_split(rows, ["week", "artist_id", "label_next", *LAGS, "growth_now"])
    split = split.select("artist_id", "week", "split", "label_next", "growth_now", *[log_size(c).alias(c) for c in LAGS])
    train = split.where("split = 'train'")
    low, high = exact_quantiles(train, ["label_next"], [1 / 3, 2 / 3])["label_next"]
    scaled = V.fit_standard_scaler(train, [*LAGS, "growth_now"]).transform(split)
    band = F.when(F.col("label_next") <= F.lit(low), 0).when(F.col("label_next") > F.lit(high), 2).otherwise(1)
    return scaled.select("artist_id", "week", "split", *SCALED, band.alias("band"))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Name the true band and add the most probable one; of equals, the lower."""
    best = F.greatest(*[f"p_{b}" for b in BANDS])
    most = F.when(F.col("p_low") == best, "low").when(F.col("p_middle") == best, "middle").otherwise("high")
    band = F.array(*map(F.lit, BANDS))[F.col("band")]
    return scored.select("artist_id", "week", band.alias("band"), most.alias("prediction"), *[f"p_{b}" for b in BANDS])


def _logistic(rows: DataFrame) -> DataFrame:
    p = class_probabilities(SCALED, fit_classes(rows.where("split = 'train'"), SCALED, "band", len(BANDS)))
    test = rows.where("split = 'test'")
    return with_prediction(test.select("artist_id", "week", "band", *[c.alias(f"p_{b}") for b, c in zip(BANDS, p)]))


def growth_band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band of every test row, the most probable one, and the probability of each."""
    return _logistic(banded_rows(spark, data_dir))


def growth_band_models(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """The same test rows scored by the linear classifier, a random forest and boosted trees."""
    rows = materialize(banded_rows(spark, data_dir))
    # The test rows are the latest and lie in few parts: deal them out, as trees take longer to score them.
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'").repartition("artist_id", "week")
    scored = _logistic(rows).select(F.lit("logistic_regression").alias("model"), "*")
    for name in ("random_forest", "gradient_boosting"):
        model = M.fit(name, train, SCALED, "band", n_estimators=trees, n_classes=len(BANDS))
        p = M.predict_proba(model, test, ["artist_id", "week", "band"])
        p = p.withColumnsRenamed({f"p{i}": f"p_{b}" for i, b in enumerate(BANDS)})
        scored = scored.unionByName(with_prediction(p).select(F.lit(name).alias("model"), "*"))
    return scored
