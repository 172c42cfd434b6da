"""Jobs over the decoded price stream, and its reconciliation with the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import messages as M
from tickstream.operators import prices as PR
from tickstream.plans import quotes as QP
from tickstream.plans.topics import decoded_prices, feed_log


def bars_from_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.daily_bars(decoded_prices(spark, tables_dir))


def price_message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.message_stats(decoded_prices(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.approx_quantiles(decoded_prices(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.heavy_hitters(decoded_prices(spark, tables_dir), 0.01)


def price_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.spike_alerts(decoded_prices(spark, tables_dir), 0.1)


def stream_vs_quote_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (symbol, date): the last bar message's close next to the merged history's close."""
    bars = M.bars(feed_log(spark, tables_dir)).where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull()
    )
    stream = bars.groupBy("symbol", "date").agg(
        F.max_by("close", F.struct("timestamp", "partition", "offset")).alias("stream_close"),
        F.count("*").alias("messages"),
    )
    history = QP.bar_history(spark, tables_dir).select("symbol", "date", F.col("close").alias("history_close"))
    rel = F.when(F.col("history_close") != 0, F.col("stream_close") / F.col("history_close") - 1)
    return stream.join(history, ["symbol", "date"]).select(
        "symbol", "date", "stream_close", "history_close", rel.alias("rel_diff"), "messages"
    )
