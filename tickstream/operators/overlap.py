"""How many headlines news outlets share, from daily Theta sketches.

A day's headlines of an outlet are kept as one small sketch. Sketches of any days are merged,
and two outlets' sketches are intersected, without reading a headline again. Up to
``2 ** LOG_ENTRIES`` distinct headlines the counts are exact; beyond that the error of both
counts is about 0.8% of all headlines that either outlet ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import is_blank
from tickstream.functions.time import utc_date

LOG_ENTRIES = 14


def daily_sketches(headlines: DataFrame) -> DataFrame:
    """One sketch of distinct exact headlines for each outlet and UTC day."""
    rows = headlines.where(~is_blank("headline") & F.col("source").isNotNull())
    return rows.groupBy("source", utc_date("timestamp").alias("day")).agg(F.theta_sketch_agg("headline", LOG_ENTRIES).alias("headlines"))


def monthly_overlap(daily: DataFrame) -> DataFrame:
    """Distinct headlines that each two outlets of a month shared, and that either of them ran."""
    month = F.date_format("day", "yyyy-MM")
    monthly = daily.groupBy(month.alias("month"), "source").agg(F.theta_union_agg("headlines", LOG_ENTRIES).alias("headlines"))
    a, b = (monthly.select("month", F.col("source").alias(f"source_{x}"), F.col("headlines").alias(f"headlines_{x}")) for x in "ab")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, "month").where("source_a < source_b").select(
        "month", "source_a", "source_b",
        estimate(F.theta_intersection("headlines_a", "headlines_b")).alias("shared"),
        estimate(F.theta_union("headlines_a", "headlines_b", LOG_ENTRIES)).alias("total"),
    )
