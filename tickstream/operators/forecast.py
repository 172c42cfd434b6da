"""Forecast of the volume that a symbol trades on its next bar.

A linear regression on logarithms weighs the last volume against the averages of the last five,
the last twenty and all earlier bars, and the size of the last price move. Every feature comes from
earlier bars only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last", "week", "month", "always", "move"]


def with_features(history: DataFrame) -> DataFrame:
    """Bars that have an earlier one, with their features. Bars without volume are left out."""
    order = Window.partitionBy("symbol").orderBy("date")
    back = lambda bars: order.rowsBetween(-bars, -1)
    rows = history.where(F.col("volume") > 0).select("symbol", "date", "volume", "close", F.log("volume").alias("log_volume"))
    change = F.when((F.col("close") > 0) & (F.lag("close").over(order) > 0), F.abs(F.log(F.col("close") / F.lag("close").over(order))))
    rows = rows.withColumn("change", F.coalesce(change, F.lit(0.0)))
    mean = lambda window: F.avg("log_volume").over(window)
    return rows.select(
        "symbol", "date", "volume", "log_volume", F.lag("volume").over(order).alias("previous"), mean(back(1)).alias("last"), mean(back(5)).alias("week"),
        mean(back(20)).alias("month"), mean(order.rowsBetween(Window.unboundedPreceding, -1)).alias("always"), F.lag("change").over(order).alias("move"),
    ).where(F.col("previous").isNotNull())


def first_test_date(history: DataFrame, share: int = 5) -> str | None:
    """The first of the latest fifth (one in ``share``, rounded up) of the dates on which anything was traded."""
    dates = history.where(F.col("volume") > 0).select("date").distinct()
    tests = -(-dates.count() // share)
    return dates.orderBy(F.col("date").desc()).limit(tests).agg(F.min("date")).first()[0]


def fit(rows: DataFrame) -> PipelineModel:
    """Fit the regression on rows of :func:`with_features`; there must be at least one."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="log_volume", predictionCol="log_forecast", regParam=1e-4, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("forecast", F.exp("log_forecast")).select("symbol", "date", "volume", "previous", "forecast")
