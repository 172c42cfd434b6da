"""Streaming entry points over a folder of landed topic-log files.

Each job takes ``(spark, tables_dir)``: it streams the ``feed_log`` files landed
in ``tables_dir`` from the earliest offset, runs until the files present are
drained (``availableNow``), and returns what its sink holds. The price, sentiment and
monitor jobs also take a ``folder``: a later call with the same one goes on where the
last one stopped. With a ``trigger`` such as ``{"processingTime": "10 seconds"}`` they
run until they are stopped. With Kafka, the source is Spark's Kafka reader with the
same column layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.frames import cores
from tickstream.functions.sentiment import lexicon_scorer, model_scorer
from tickstream.functions.time import parse_utc_instant
from tickstream.operators import messages as M
from tickstream.schemas import TOPIC_POSTS, TOPIC_PRICES
from tickstream.session import run_folder
from tickstream.sinks import tables as T
from tickstream.sources.landed import read_table, table_pattern
from tickstream.streaming import jobs as S


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log as a stream; its files may be few, so each batch is dealt over all cores."""
    return S.feed_log_stream(spark, table_pattern(tables_dir, "feed_log"), partitions=cores(spark))


def stream_prices(
    spark: SparkSession, tables_dir: str, folder: str | None = None, trigger: dict = S.AVAILABLE_NOW
) -> DataFrame:
    """Whole price job: price topic -> (symbol, price) -> append to table ``stock_prices``."""
    root = folder or run_folder(spark, "stream_prices")
    table_dir = os.path.join(root, "stock_prices")
    prices = S.price_stream(_log_stream(spark, tables_dir))
    S.await_all(S.start_price_job(prices, table_dir, os.path.join(root, "checkpoint"), trigger=trigger))
    return S.read_prices(spark, table_dir)


def _sentiment_job(spark: SparkSession, tables_dir: str, folder: str | None, trigger: dict, words: str, scorer) -> DataFrame:
    root = folder or run_folder(spark, "stream_sentiment")
    table = S.sentiment_table(os.path.join(root, "stock_news_sentiment"))
    q = S.start_sentiment_job(
        S.headline_stream(_log_stream(spark, tables_dir)),
        read_table(spark, tables_dir, words),
        table,
        os.path.join(root, "rejects"),
        os.path.join(root, "checkpoint"),
        trigger=trigger,
        scorer=scorer,
    )
    S.await_all(q)
    return S.read_sentiment(spark, table).drop("timestamp")


def stream_sentiment(
    spark: SparkSession, tables_dir: str, folder: str | None = None, trigger: dict = S.AVAILABLE_NOW
) -> DataFrame:
    """Whole sentiment job with the pretrained classifier: one row per exact headline, last write wins."""
    return _sentiment_job(spark, tables_dir, folder, trigger, "sentiment_model", model_scorer)


def stream_sentiment_lexicon(
    spark: SparkSession, tables_dir: str, folder: str | None = None, trigger: dict = S.AVAILABLE_NOW
) -> DataFrame:
    """Whole sentiment job with the word-list scorer: one row per exact headline, last write wins."""
    return _sentiment_job(spark, tables_dir, folder, trigger, "sentiment_lexicon", lexicon_scorer)


def run_feed_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price and sentiment jobs together until either ends; report each sink's size."""
    root = run_folder(spark, "feed_service")
    # Forget queries that ended earlier in this session, so waiting below sees only these two.
    spark.streams.resetTerminated()
    prices_dir = os.path.join(root, "stock_prices")
    table = S.sentiment_table(os.path.join(root, "stock_news_sentiment"))
    prices = S.start_price_job(
        S.price_stream(_log_stream(spark, tables_dir)), prices_dir, os.path.join(root, "checkpoints", "stream_prices")
    )
    sentiment = S.start_sentiment_job(
        S.headline_stream(_log_stream(spark, tables_dir)),
        read_table(spark, tables_dir, "sentiment_lexicon"),
        table,
        os.path.join(root, "rejects"),
        os.path.join(root, "checkpoints", "stream_sentiment"),
    )
    spark.streams.awaitAnyTermination()
    S.await_all(prices, sentiment)
    spark.streams.resetTerminated()
    n_prices = S.read_prices(spark, prices_dir).agg(F.count("*").alias("rows"))
    n_docs = S.read_sentiment(spark, table).agg(F.count("*").alias("rows"))
    return n_prices.select(F.lit("stock_prices").alias("sink"), "rows").unionByName(
        n_docs.select(F.lit("stock_news_sentiment").alias("sink"), "rows")
    )


def monitor_topics(
    spark: SparkSession,
    tables_dir: str,
    print_lines: bool = True,
    folder: str | None = None,
    trigger: dict = S.AVAILABLE_NOW,
) -> DataFrame:
    """Replay all three topics from the earliest offset and render every message as a line.

    Lines are printed where they are processed and kept in a table; a malformed message is
    rendered like any other, so it can never stop or restart the monitor.
    """
    root = folder or run_folder(spark, "monitor")
    table_dir = os.path.join(root, "lines")
    log = _log_stream(spark, tables_dir)
    S.await_all(S.start_monitor_job(log, table_dir, os.path.join(root, "checkpoint"), trigger=trigger, print_lines=print_lines))
    return spark.read.parquet(table_dir).drop("epoch")


JOB_START = "2024-07-01T00:00:00Z"


def backlog_floors(log: DataFrame, topic: str, start: str) -> dict[int, int]:
    """Per partition, the highest offset whose timestamp is before ``start`` (one row per partition)."""
    before = log.where((F.col("topic") == topic) & (F.col("timestamp") < parse_utc_instant(F.lit(start))))
    return {r.partition: r.floor for r in before.groupBy("partition").agg(F.max("offset").alias("floor")).collect()}


def kafka_starting_offsets(topic: str, floors: dict[int, int]) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source that skips each partition's backlog."""
    import json

    return json.dumps({topic: {str(p): o + 1 for p, o in floors.items()}})


def read_topic_latest(spark: SparkSession, tables_dir: str, start: str = JOB_START) -> DataFrame:
    """Subscribe to the price topic at 'latest' as of ``start`` and decode what arrives after."""
    floors = backlog_floors(read_table(spark, tables_dir, "feed_log"), TOPIC_PRICES, start)
    stream = _log_stream(spark, tables_dir)
    if floors:
        floor = F.create_map(*[x for p, o in floors.items() for x in (F.lit(p), F.lit(o))])
        stream = stream.where(F.col("offset") > F.coalesce(floor[F.col("partition")], F.lit(-1)))
    root = run_folder(spark, "read_topic_latest")
    table_dir = os.path.join(root, "stock_prices")
    q = S.start_price_job(S.price_stream(stream), table_dir, os.path.join(root, "checkpoint"), name="read_topic_latest")
    S.await_all(q)
    return S.read_prices(spark, table_dir)


def _run_update(spark: SparkSession, agg: DataFrame, keys: list[str], name: str) -> DataFrame:
    root = run_folder(spark, name)
    table = T.KeyedTable(os.path.join(root, "table"), keys, ["_epoch"], agg.columns + ["_epoch"])
    S.await_all(S.start_update_aggregate(agg, table, os.path.join(root, "checkpoint"), name))
    return table.read(spark).drop("_epoch")


def windowed_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per topic in five-minute event-time windows; late messages included."""
    msgs = S.distinct_stream(_log_stream(spark, tables_dir))
    agg = msgs.groupBy("topic", F.window("timestamp", "5 minutes").alias("w")).agg(F.count("*").alias("messages"))
    agg = agg.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")
    return _run_update(spark, agg, ["topic", "window_start"], "windowed_message_counts")


def sliding_price_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per symbol over one-hour windows sliding every fifteen minutes."""
    prices = S.price_stream(_log_stream(spark, tables_dir)).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )
    agg = prices.groupBy("symbol", F.window("timestamp", "1 hour", "15 minutes").alias("w")).agg(
        F.count("*").alias("messages"), F.avg(F.col("price").cast("double")).alias("avg_price")
    )
    agg = agg.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "avg_price")
    return _run_update(spark, agg, ["symbol", "window_start"], "sliding_price_average")


def latest_price_per_symbol_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateful per-symbol current price: the message with the greatest (timestamp, partition, offset)."""
    prices = S.price_stream(_log_stream(spark, tables_dir)).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )
    order = F.struct("timestamp", "partition", "offset")
    agg = prices.groupBy("symbol").agg(F.max_by(F.struct("price", "timestamp", "partition", "offset"), order).alias("w"))
    agg = agg.select("symbol", "w.price", "w.timestamp", "w.partition", "w.offset")
    return _run_update(spark, agg, ["symbol"], "latest_price_per_symbol_stream")


def forum_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per community: a gap of more than thirty minutes starts a new session."""
    messages = S.distinct_stream(M.on_topic(_log_stream(spark, tables_dir), TOPIC_POSTS))
    posts = M.decode(messages, M.post_decoder()).where(F.col("subreddit").isNotNull())
    agg = posts.groupBy("subreddit", F.session_window("timestamp", "30 minutes").alias("s")).agg(
        F.count("*").alias("messages")
    )
    agg = agg.select("subreddit", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "messages")
    root = run_folder(spark, "forum_sessions")
    table_dir = os.path.join(root, "sessions")
    # Sessions of a busy community are merged before the shuffle. A query keeps the setting it starts with.
    merge = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "true")
    try:
        query = S.start_complete_aggregate(agg, table_dir, os.path.join(root, "checkpoint"), "forum_sessions")
    finally:
        spark.conf.set(merge, before)
    S.await_all(query)
    return S.read_newest_epoch(spark, table_dir)
