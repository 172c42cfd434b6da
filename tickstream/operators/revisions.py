"""Every version of each daily bar, with the period in which it was the newest one known.

Providers revise bars after the fact. A backtest that reads the merged history sees
revisions that nobody knew at the time; one that reads this table by ``valid_from`` and
``valid_to`` does not.

The table is kept in two folders, both partitioned by the month of the bar:

* ``entries``: each typed entry of each response, one subfolder per merged batch;
* ``versions``: the result. A merge computes only those months anew that its batch has bars of.

A response may arrive after others that were requested later. It can split a version
in two, and then the entries tell which values came back when.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.time import utc_date

VALUES = ("open", "high", "low", "close", "volume")
BAR = "symbol string, date string, open double, high double, low double, close double, volume bigint"
ENTRIES = f"{BAR}, requested_at timestamp, response_id {{id}}, batch string, month string"
VERSIONS = f"{BAR}, version bigint, valid_from timestamp, valid_to timestamp, month string"


def bar_versions(entries: DataFrame) -> DataFrame:
    """The versions of each (symbol, date) from entries in any order, repeated ones included.

    Popular symbols are requested again and again, mostly without a change. So changes are
    first sought within each day of requests, and only they and each day's first
    entry are compared over the whole time.
    """
    values = F.struct(*VALUES)
    day = Window.partitionBy("symbol", "date", "requested_on").orderBy("requested_at", "response_id")
    whole = Window.partitionBy("symbol", "date").orderBy("requested_at")

    def changes(rows: DataFrame, order) -> DataFrame:
        # NULLs within two structs count as equal.
        return rows.withColumn("before", F.lag("bar").over(order)).where(~F.col("before").eqNullSafe(F.col("bar"))).drop("before")

    rows = entries.where(F.col("close").isNotNull()).select(
        "symbol", "date", "requested_at", "response_id", utc_date("requested_at").alias("requested_on"), values.alias("bar")
    )
    # Of entries requested at one instant, the last in order counts.
    last = rows.withColumn("next_at", F.lead("requested_at").over(day)).where("next_at IS NULL OR next_at > requested_at").drop("next_at")
    return changes(changes(last, day), whole).select(
        "symbol", "date", F.row_number().over(whole).cast("bigint").alias("version"), "bar.*",
        F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(whole).alias("valid_to"),
    )


def merge(spark: SparkSession, folder: str, entries: DataFrame, batch: str) -> DataFrame:
    """Merge the entries of new responses into the table in ``folder`` and return the whole table.

    A batch that is merged again under its name replaces its own entries, so a merge
    that failed can simply be repeated.
    """
    known, versions = os.path.join(folder, "entries"), os.path.join(folder, "versions")
    month = F.when(F.col("date").rlike(r"^\d{4}-\d{2}"), F.substring("date", 1, 7)).otherwise("other")
    new = entries.where(F.col("close").isNotNull()).select("symbol", "date", *VALUES, "requested_at", "response_id", month.alias("month"))
    own = os.path.join(known, f"batch={batch}")
    new.write.mode("overwrite").partitionBy("month").parquet(own)
    id_type = entries.schema["response_id"].dataType.simpleString()
    stored = spark.read.schema(ENTRIES.format(id=id_type)).parquet(known)
    # Months are few, whatever the number of bars.
    touched = [r.month for r in stored.where(F.col("batch") == batch).select("month").distinct().collect()]
    changed = bar_versions(stored.where(F.col("month").isin(touched))).withColumn("month", month)
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(versions)
    return spark.read.schema(VERSIONS).parquet(versions).select("symbol", "date", "version", *VALUES, "valid_from", "valid_to")
