"""Single-step jobs: one operator of the feed pipeline over a whole landed table.

Each job applies one step (a scan, a filter, a projection, a codec) to every
row of its input, so a step can be inspected, tested and timed on its own. The
whole pipelines in the other modules compose the same operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import json as J
from tickstream.functions.frames import computed_once, cores
from tickstream.operators import messages as M
from tickstream.operators import news as N
from tickstream.operators import posts as PO
from tickstream.operators import quotes as Q
from tickstream.plans import feeds as FP
from tickstream.plans import news as NP
from tickstream.plans import posts as PP
from tickstream.plans import quotes as QP
from tickstream.plans.topics import feed_log
from tickstream.schemas import FEED_TOPICS
from tickstream.session import run_folder
from tickstream.sources.landed import table_pattern
from tickstream.streaming import jobs as S


def scan_quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed quote responses read with their declared schema, with the number of daily entries.

    ``series_days`` is NULL when the body holds no daily-series object.
    """
    series = Q.with_series(QP.responses(spark, tables_dir), ["response_id", "requested_at"])
    days = F.when(F.col("_series").isNotNull(), F.size("_series"))
    return series.select("response_id", "symbol", "requested_at", days.alias("series_days"))


def scan_news_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed news responses with the length of their ``articles`` array (NULL when there is none)."""
    doc = NP.responses(spark, tables_dir).select(
        "response_id", "search_term", "requested_at", J.parse("body").alias("_doc")
    )
    articles = F.try_variant_get("_doc", "$.articles", "array<variant>")
    return doc.select("response_id", "search_term", "requested_at", F.size(articles).alias("articles"))


def scan_post_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forum listings as landed, with their declared schema."""
    return PP.listings(spark, tables_dir)


def filter_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-symbol rule: a missing symbol means the default, an empty one is refused."""
    rows = QP.responses(spark, tables_dir).select("response_id", F.col("symbol").alias("requested"))
    symbol = Q.request_symbol(F.col("requested"))
    return rows.select("response_id", "requested", symbol.alias("symbol"), (F.length(symbol) >= 1).alias("accepted"))


def filter_quote_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each quote body is an object holding a non-empty daily series, and why not."""
    series = Q.with_series(QP.responses(spark, tables_dir), ["response_id"])
    return series.select("response_id", F.col("_envelope").isNull().alias("accepted"), F.col("_envelope").alias("reason"))


def filter_news_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each news body is an object holding an ``articles`` array (an empty one passes)."""
    doc = NP.responses(spark, tables_dir).select("response_id", J.parse("body").alias("_doc"))
    articles = F.try_variant_get("_doc", "$.articles", "array<variant>")
    return doc.select("response_id", articles.isNotNull().alias("accepted"))


def filter_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of the tracked communities only."""
    return PO.tracked(PP.listings(spark, tables_dir))


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reject record of the three ingests: feed, record id, failed check and raw input."""
    quotes = Q.rejects(Q.classify_responses(QP.responses(spark, tables_dir)))
    news = N.rejects(N.classify_responses(NP.responses(spark, tables_dir)))
    posts = PO.rejects(PP.listings(spark, tables_dir))
    return quotes.unionByName(news).unionByName(posts)


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price messages decoded into a struct and expanded into columns, reading only ``price``."""
    log = M.on_topic(feed_log(spark, tables_dir), "stock_prices")
    schema = "symbol string, price float"
    parsed = log.select("partition", "offset", F.from_json(M.value_text("value"), schema).alias("data"))
    return M.distinct_messages(parsed.select("partition", "offset", "data.*"), ("partition", "offset"))


def project_sentiment_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sentiment documents: exact headline as key, and its label."""
    from tickstream.streaming.feeds import stream_sentiment_lexicon

    return stream_sentiment_lexicon(spark, tables_dir).select("headline", "sentiment")


def merge_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three feed topics as one log of distinct messages, tagged by topic, value as text."""
    log = feed_log(spark, tables_dir).where(F.col("topic").isin(*FEED_TOPICS))
    text = log.select("topic", "partition", "offset", "timestamp", M.value_text("value").alias("value"))
    return M.distinct_messages(text)


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ingested bar, article and post encoded as the JSON text of its message."""
    return FP.all_messages(spark, tables_dir).select("topic", "record_key", F.col("value").cast("string").alias("value"))


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes as text, with a flag for bytes that are not valid UTF-8."""
    log = feed_log(spark, tables_dir)
    raw = log.select("topic", "partition", "offset", F.col("value").cast("string").alias("_raw"))
    out = raw.select(
        "topic",
        "partition",
        "offset",
        F.make_valid_utf8("_raw").alias("text"),
        F.when(F.col("_raw").isNotNull(), F.is_valid_utf8("_raw")).alias("valid_utf8"),
    )
    return M.distinct_messages(computed_once(out))


def format_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's line for every distinct message of the three topics."""
    return M.monitor_lines(feed_log(spark, tables_dir).where(F.col("topic").isin(*FEED_TOPICS)))


def read_topic_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every topic of the log as a stream from its oldest offset, keeping the envelope."""
    root = run_folder(spark, "read_topic_earliest")
    table_dir = os.path.join(root, "replay")
    source = S.feed_log_stream(spark, table_pattern(tables_dir, "feed_log"), partitions=cores(spark))
    msgs = S.distinct_stream(source)
    rows = msgs.select(*M.MESSAGE_KEY, "timestamp", M.value_text("value").alias("text"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        from tickstream.sinks import tables as T

        T.write_epoch(batch, table_dir, epoch_id)

    sink = S.guarded("read_topic_earliest", write)
    S.await_all(S._start(rows, "read_topic_earliest", os.path.join(root, "checkpoint"), sink, S.AVAILABLE_NOW))
    return spark.read.parquet(table_dir).drop("epoch")
