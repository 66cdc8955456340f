"""Honest probabilities: how often predictions of a given probability are right."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.published import new_version, newest_version


def fit_calibration(scored: DataFrame, probability: str = "probability", hit: str = "hit") -> IsotonicRegressionModel | None:
    """The never falling curve with the least squared distance from ``hit`` (1 or 0); None without rows.

    Rows of one probability are averaged first.
    """
    points = scored.filter(F.col(probability).isNotNull() & F.col(hit).isNotNull()).groupBy(
        F.col(probability).alias("p")).agg(F.avg(hit).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p", labelCol="share", weightCol="n", predictionCol="calibrated").fit(points)


def save_calibration(spark: SparkSession, model: IsotonicRegressionModel, path: str) -> None:
    """Replace the curve published at ``path``."""
    with new_version(spark, path) as version:
        model.save(f"{version}/curve")


def load_calibration(spark: SparkSession, path: str) -> IsotonicRegressionModel:
    return IsotonicRegressionModel.load(f"{newest_version(spark, path)}/curve")


def calibrate(scored: DataFrame, model: IsotonicRegressionModel | None, probability: str = "probability") -> DataFrame:
    """``scored`` with the column ``calibrated``: the curve at the probability, straight between its points.

    Beyond its ends the curve keeps its end values.  NULL probabilities, and all
    of them without a curve, give NULL.
    """
    if model is None:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    rows = model.setFeaturesCol("_p").transform(scored.withColumn("_p", F.coalesce(probability, F.lit(0.0))))
    return rows.withColumn("calibrated", F.when(F.col(probability).isNotNull(), F.col("calibrated"))).drop("_p")
