"""As-of lookups: the last price of a symbol at or before an instant.

A symbol can carry a large share of all messages, so its prices are never one window.
Prices and lookups are cut into UTC hours. Inside an hour a lookup takes the last price
before it; one that finds none takes the price carried over from the symbol's last active
hour, out of a small table with one row for each symbol and hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import utc_hour


def last_prices(prices: DataFrame, lookups: DataFrame, work_dir: str) -> DataFrame:
    """``lookups`` with ``found``, the last price of the symbol at or before ``instant``.

    ``prices`` has symbol, timestamp, partition, offset and price; prices of one timestamp
    are ordered by partition and offset. ``lookups`` has symbol, instant and other columns.
    ``found`` has the price and its timestamp; it is null if the symbol had no price yet.
    """
    spark = prices.sparkSession
    order = F.struct("timestamp", "partition", "offset", "price")
    kinds = {f.name: f.dataType for f in lookups.schema if f.name not in ("symbol", "instant")}
    priced = prices.select("symbol", F.col("timestamp").alias("instant"), order.alias("_price"))
    asked = lookups.select("symbol", "instant", F.struct(*kinds).alias("_lookup"))
    events = priced.unionByName(asked, allowMissingColumns=True).withColumn("_hour", utc_hour("instant"))
    # Both steps below read the events; written once, they are decoded once.
    path = os.path.join(work_dir, "events")
    events.write.parquet(path)
    events = spark.read.parquet(path)

    hours = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("symbol", "_hour").agg(F.max("_price").alias("_last")).select(
        "symbol", "_hour", F.last("_last", ignorenulls=True).over(hours).alias("_carried")
    )
    # At equal instants prices come first, so a lookup sees them.
    within = Window.partitionBy("symbol", "_hour").orderBy("instant", F.col("_price").isNull(), "_price")
    latest = F.last("_price", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = events.withColumn("_latest", latest).where(F.col("_lookup").isNotNull())
    found = F.coalesce("_latest", "_carried")
    return seen.join(carried, ["symbol", "_hour"]).select(
        "symbol", "instant", *(F.col(f"_lookup.{name}").alias(name) for name in kinds),
        F.when(found.isNotNull(), F.struct(found["price"].alias("price"), found["timestamp"].alias("timestamp"))).alias("found"),
    )


def price_impact(named: DataFrame, prices: DataFrame, work_dir: str, hours: int = 24) -> DataFrame:
    """The price in force at each message naming a symbol, the last one of the ``hours`` after it, and the change.

    ``named`` has one row for each message and symbol: partition, offset, timestamp, symbol.
    """
    later = F.col("timestamp") + F.expr(f"INTERVAL {hours} HOURS")
    instants = (F.struct(at.alias("instant"), F.lit(is_later).alias("later")) for at, is_later in ((F.col("timestamp"), False), (later, True)))
    lookups = named.select("symbol", "partition", "offset", F.col("timestamp").alias("named_at"), F.inline(F.array(*instants)))
    found = last_prices(prices, lookups, work_dir)
    after = F.col("later") & (F.col("found.timestamp") > F.col("named_at"))
    both = found.groupBy("partition", "offset", "symbol", F.col("named_at").alias("timestamp")).agg(
        F.max(F.when(~F.col("later"), F.col("found.price"))).alias("price_before"), F.max(F.when(after, F.col("found.price"))).alias("price_after")
    )
    change = F.try_divide(F.col("price_after").cast("double"), F.col("price_before").cast("double")) - 1
    return both.withColumn("change", change)
