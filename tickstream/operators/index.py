"""A market index of the most traded symbols, chosen anew each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_members(history: DataFrame, size: int = 50) -> DataFrame:
    """The ``size`` symbols of each month with the greatest turnover in the month before, and that turnover.

    The month before is the nearest one in which anything was traded, so no bar of a
    month, or of a later one, decides who is in the index.
    """
    month = F.substring("date", 1, 7)
    traded = F.when((F.col("close") > 0) & (F.col("volume") > 0), F.col("close") * F.col("volume"))
    turnover = history.groupBy(month.alias("month"), "symbol").agg(F.sum(traded).alias("turnover"))
    greatest = Window.partitionBy("month").orderBy(F.col("turnover").desc(), "symbol")
    chosen = turnover.where("turnover IS NOT NULL").withColumn("rank", F.row_number().over(greatest)).where(F.col("rank") <= size)
    # One row per month of the calendar, so this window may be a single one.
    months = turnover.groupBy("month").agg(F.max(F.when(F.col("turnover").isNotNull(), F.col("month"))).alias("traded"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    source = months.select("month", F.last("traded", ignorenulls=True).over(before).alias("source"))
    return source.join(chosen.withColumnRenamed("month", "source"), "source").select("month", "symbol", "turnover")


def level(returns: DataFrame, members: DataFrame, start: float = 100.0) -> DataFrame:
    """Return of the index on each date, weighted by turnover, and the level that the returns compound to."""
    held = returns.where(F.col("ret").isNotNull()).withColumn("month", F.substring("date", 1, 7)).join(members, ["month", "symbol"])
    daily = held.groupBy("date").agg(
        F.count("*").alias("members"), (F.sum(F.col("turnover") * F.col("ret")) / F.sum("turnover")).alias("ret")
    )
    # One row per trading date.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("level", start * F.product(1 + F.col("ret")).over(upto))
