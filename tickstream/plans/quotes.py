"""Quote jobs: ingest, rejects, bar history and the analytics built on it.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed
tables, and returns a DataFrame. Jobs that deliver data (the ingest, the bar
history table) also write it under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import json as J
from tickstream.functions.time import parse_iso_date, utc_date
from tickstream.operators import bars as B
from tickstream.operators import messages as M
from tickstream.operators import quotes as Q
from tickstream.schemas import BAR, TOPIC_PRICES
from tickstream.session import run_folder
from tickstream.sinks import tables as T
from tickstream.sinks import topics as P
from tickstream.sources.landed import read_table


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def bar_messages(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bars as producer messages on the price topic, keyed by their response id."""
    return P.messages(bars, TOPIC_PRICES, list(BAR.fieldNames()), F.col("response_id"), keep)


def run_quote_ingest(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Validate, pick and type latest bars; write rejects; publish bars; return the bars.

    The responses are parsed once: the classified result is written as a table
    (which also cuts the lineage), and rejects and messages are read from it.
    """
    staged = os.path.join(out_dir, "classified")
    Q.classify_responses(landed).drop("requested_at").write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    T.write_rejects(Q.rejects(classified), os.path.join(out_dir, "rejects"))
    bars = Q.accepted_bars(classified)
    P.publish_to_log(bar_messages(bars), os.path.join(out_dir, "topics"))
    return bars


def ingest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole quote ingest: one typed latest bar per accepted response, published as a message."""
    return run_quote_ingest(spark, responses(spark, tables_dir), run_folder(spark, "ingest_quotes"))


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed latest bar of every accepted response, without writing anything."""
    return Q.accepted_bars(Q.classify_responses(responses(spark, tables_dir)))


def quote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response the ingest rejects, with the failed check and the raw body."""
    return Q.rejects(Q.classify_responses(responses(spark, tables_dir)))


def explode_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.explode_daily_bars(responses(spark, tables_dir)).drop("requested_at")


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged bar history, computed from all landed responses."""
    return Q.merge_bar_history(Q.explode_daily_bars(responses(spark, tables_dir)))


def upsert_bar_history(spark: SparkSession, history_dir: str, new_responses: DataFrame) -> DataFrame:
    """Merge new responses into the stored history table with the newest-response rule.

    The stored table keeps, per (symbol, date), the winning entry's request time
    and id plus the entry count, so a merge only reads the table and the new
    entries, never old responses. Each merge writes a new version folder. Responses
    that an earlier merge took in are left out, so a repeated merge changes nothing.
    """
    last = T.latest_version(spark, history_dir)
    merged_ids = os.path.join(history_dir, "_merged")
    if last is not None:
        # Ids of a merge that failed before it wrote its version do not count.
        known = spark.read.parquet(merged_ids).where(F.col("version") <= last).select("response_id")
        new_responses = new_responses.join(known, "response_id", "left_anti").select(*new_responses.columns)
    entries = Q.explode_daily_bars(new_responses).where(F.col("close").isNotNull())
    fresh = entries.select(
        "symbol", "date", "requested_at", "response_id", *Q.PRICE_FIELDS, "volume", F.lit(1).cast("bigint").alias("n")
    )
    if last is not None:
        stored = spark.read.parquet(os.path.join(history_dir, f"version={last}"))
        fresh = fresh.unionByName(stored.select(*fresh.columns))
    bar = F.struct("requested_at", "response_id", *Q.PRICE_FIELDS, "volume")
    merged = (
        fresh.groupBy("symbol", "date")
        .agg(F.max_by(bar, F.struct("requested_at", "response_id")).alias("b"), F.sum("n").alias("n"))
        .select("symbol", "date", "b.*", "n")
    )
    version = f"version={0 if last is None else last + 1}"
    target = os.path.join(history_dir, version)
    new_responses.select("response_id").distinct().write.mode("overwrite").parquet(os.path.join(merged_ids, version))
    merged.write.parquet(target)
    return spark.read.parquet(target)


def build_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per (symbol, date), newest response winning, stored as a keyed table."""
    history_dir = os.path.join(run_folder(spark, "bar_history"), "history")
    table = upsert_bar_history(spark, history_dir, responses(spark, tables_dir))
    return table.select("symbol", "date", *Q.PRICE_FIELDS, "volume", F.col("n").alias("n_responses"))


def latest_close_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest close as it is stored after the producer-to-consumer seam."""
    classified = Q.classify_responses(responses(spark, tables_dir))
    accepted = classified.where(F.col("reason").isNull())
    latest = Q.latest_close_per_symbol(accepted.select("symbol", "date", "close", "requested_at", "response_id"))
    # Round trip through the message format: encode the bar, decode the price (price, else close).
    wire = latest.select("symbol", "date", J.encode(F.struct("symbol", "date", "close")).alias("value"))
    return M.decode(wire, M.price_decoder(), keep=("date",)).select("symbol", "date", "price")


def conflicting_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = Q.explode_daily_bars(responses(spark, tables_dir)).where(F.col("close").isNotNull())
    # Distinct closes are counted after a (symbol, date, close) partial reduce.
    closes = entries.groupBy("symbol", "date", "close").count()
    return (
        closes.groupBy("symbol", "date")
        .agg(F.count("*").alias("versions"), F.min("close").alias("min_close"), F.max("close").alias("max_close"))
        .where(F.col("versions") > 1)
    )


def stale_quotes(spark: SparkSession, tables_dir: str, min_lag_days: int = 3) -> DataFrame:
    classified = Q.classify_responses(responses(spark, tables_dir)).where(F.col("reason").isNull())
    requested_date = utc_date("requested_at")
    lag = F.date_diff(requested_date, parse_iso_date("date"))
    return (
        classified.select("response_id", "symbol", "date", requested_date.alias("requested_date"), lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_lag_days)
    )


def quote_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = Q.classify_responses(responses(spark, tables_dir))
    ok = F.col("reason").isNull()
    return (
        classified.groupBy("symbol")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(ok).alias("accepted"),
            F.max(F.when(ok, F.col("date"))).alias("latest_date"),
        )
        .select("symbol", "requests", "accepted", (F.col("requests") - F.col("accepted")).alias("rejected"), "latest_date")
    )


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_returns(bar_history(spark, tables_dir))


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.moving_average(bar_history(spark, tables_dir), 20)


def exponential_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.exponential_moving_average(bar_history(spark, tables_dir), 10)


def symbol_volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.volume_leaders(bar_history(spark, tables_dir), 10)


def bar_history_gaps(spark: SparkSession, tables_dir: str, min_gap_days: int = 5) -> DataFrame:
    """Consecutive bars of a symbol's merged history at least ``min_gap_days`` calendar days apart.

    Weekends and one-day holidays leave gaps of up to four days; longer gaps
    point at missing data in the landed responses.
    """
    return B.history_gaps(bar_history(spark, tables_dir), min_gap_days)


def symbol_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk figures of each symbol: volatility, bad-day return and deepest fall from a peak."""
    return B.risk_profile(bar_history(spark, tables_dir))


def symbol_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return correlations among the 20 most-covered symbols.

    Choosing the symbols and pivoting their returns both read the returns, so
    they are written once to the shared folder instead of being computed twice.
    """
    path = os.path.join(run_folder(spark, "symbol_correlation"), "returns")
    daily_returns(spark, tables_dir).write.parquet(path)
    return B.return_correlation(spark.read.parquet(path), top=20, min_dates=20)
