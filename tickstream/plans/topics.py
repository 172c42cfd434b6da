"""Topic-log jobs: decoders, validation, de-duplication and log health reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import messages as M
from tickstream.schemas import TOPIC_NEWS
from tickstream.session import run_folder
from tickstream.sources.landed import read_table


def feed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_log")


def decode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.bars(feed_log(spark, tables_dir)).drop("timestamp")


def decode_price_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's literal decoding: only a ``price`` field, so bars arrive with NULL price."""
    return M.prices(feed_log(spark, tables_dir), fallback_close=False).drop("timestamp")


def decode_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price messages decoded as the price job stores them: symbol, and price else close."""
    return M.prices(feed_log(spark, tables_dir)).drop("timestamp")


def decoded_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price messages decoded as the price job stores them (price, else close), with timestamps."""
    return M.prices(feed_log(spark, tables_dir))


def decode_headline_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.headlines(feed_log(spark, tables_dir)).drop("timestamp")


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.posts(feed_log(spark, tables_dir)).drop("timestamp")


def decode_schemaless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.schemaless(feed_log(spark, tables_dir))


def invalid_messages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-topic counts of each validity class; non-object messages are quarantined with their envelope."""
    out_dir = run_folder(spark, "invalid_messages")
    staged = os.path.join(out_dir, "classified")
    M.classified(feed_log(spark, tables_dir)).write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    classified.where(F.col("class") != "objects").write.mode("overwrite").partitionBy("topic").parquet(
        os.path.join(out_dir, "quarantine")
    )
    return M.invalid_report(classified)


def dedupe_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted copy of the log: one row per (topic, partition, offset), written by topic."""
    target = os.path.join(run_folder(spark, "compacted_log"), "log")
    compacted = M.distinct_messages(feed_log(spark, tables_dir))
    compacted.write.mode("overwrite").partitionBy("topic").parquet(target)
    return spark.read.parquet(target).select("key", "value", "topic", "partition", "offset", "timestamp")


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_report(feed_log(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.late_messages(feed_log(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.partition_summary(feed_log(spark, tables_dir))


def replay_topic_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded replay of the news topic from its oldest offset, envelope kept for ordering."""
    news = M.on_topic(feed_log(spark, tables_dir), TOPIC_NEWS)
    replay = news.select("partition", "offset", "timestamp", M.value_text("value").alias("text"))
    return M.distinct_messages(replay, ("partition", "offset"))
