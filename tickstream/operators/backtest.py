"""Backtest of trading on news: one bar long or short, as the news of the days before it says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(news: DataFrame) -> DataFrame:
    """``side`` (1 long, -1 short) of each symbol and bar with more good news than bad, or the reverse.

    ``news`` has the positive and negative messages of each symbol and day with the bar
    that follows them. Several days, such as a weekend's, can lead to one bar.
    """
    net = news.groupBy("symbol", "next_date").agg(
        F.sum(F.col("positive") - F.col("negative")).alias("net"), F.first("next_ret").alias("ret")
    )
    return net.where((F.col("net") != 0) & F.col("ret").isNotNull()).select("symbol", F.col("next_date").alias("date"), F.signum("net").alias("side"), "ret")


def compounded(held: DataFrame) -> DataFrame:
    """Equally weighted return of each date's positions, and the equity that they compound to.

    The running product is over one row per trading date, whatever the number of symbols or messages.
    """
    daily = held.groupBy("date").agg(
        F.count_if(F.col("side") > 0).alias("longs"), F.count_if(F.col("side") < 0).alias("shorts"), F.avg(F.col("side") * F.col("ret")).alias("ret")
    )
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("equity", F.product(1 + F.col("ret")).over(upto))
