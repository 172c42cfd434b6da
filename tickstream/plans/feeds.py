"""Jobs spanning the three ingests: publishing all topics, validation overview, seam check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.time import parse_iso_date
from tickstream.operators import bars as B
from tickstream.operators import messages as M
from tickstream.operators import news as N
from tickstream.operators import posts as PO
from tickstream.operators import quotes as Q
from tickstream.plans import news as NP
from tickstream.plans import posts as PP
from tickstream.plans import quotes as QP
from tickstream.session import run_folder
from tickstream.sinks import topics as P


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer messages for every ingested bar, article and post."""
    bars = Q.accepted_bars(Q.classify_responses(QP.responses(spark, tables_dir)))
    return (
        QP.bar_messages(bars)
        .unionByName(NP.article_messages(NP.articles(spark, tables_dir)))
        .unionByName(PP.post_messages(PP.first_posts(spark, tables_dir)))
    )


def publish_feed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all ingested records to a topic log folder; return what was written."""
    log_dir = os.path.join(run_folder(spark, "feed_topics"), "topics")
    P.publish_to_log(all_messages(spark, tables_dir), log_dir)
    written = P.read_log(spark, log_dir)
    return written.select("topic", P.header("record_key").alias("record_key"), M.value_text("value").alias("value"))


def producer_consumer_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode bars and articles as the producer does, decode them as the consumer does, compare."""
    bars = Q.accepted_bars(Q.classify_responses(QP.responses(spark, tables_dir)))
    bar_msgs = QP.bar_messages(bars.withColumn("_close", F.col("close")), keep=("_close",))
    bar_check = M.decode(bar_msgs, M.price_decoder(), keep=("topic", "record_key", "_close")).select(
        "topic", "record_key", F.col("price").eqNullSafe(F.col("_close").cast("float")).alias("ok")
    )
    arts = NP.articles(spark, tables_dir)
    art_msgs = NP.article_messages(arts.withColumn("_title", F.col("title")), keep=("_title",))
    art_check = M.decode(art_msgs, M.headline_decoder(), keep=("topic", "record_key", "_title")).select(
        "topic", "record_key", F.col("headline").eqNullSafe(F.col("_title")).alias("ok")
    )
    return bar_check.unionByName(art_check)


def symbol_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how much each feed carries it: quote requests and accepted quotes,
    price messages, news-topic headlines naming it in parentheses, and distinct
    forum posts naming it as a cashtag.

    Each feed is reduced to counts per symbol first; the counts are then stacked
    and summed in one aggregation, so no join across feeds is needed.
    """
    from tickstream.functions.text import cashtags, paren_symbols
    from tickstream.plans.headlines import headlines as news_headlines
    from tickstream.plans.topics import decoded_prices

    measures = ("quote_requests", "accepted_quotes", "price_messages", "news_headlines", "forum_posts")

    def counts(df: DataFrame, symbol, measure: str, value) -> DataFrame:
        agg = df.groupBy(symbol.alias("symbol")).agg(value.alias("_n"))
        return agg.select("symbol", *[(F.col("_n") if m == measure else F.lit(0)).cast("bigint").alias(m) for m in measures])

    classified = Q.classify_responses(QP.responses(spark, tables_dir))
    quotes = classified.groupBy("symbol").agg(
        F.count("*").alias("quote_requests"), F.count_if(F.col("reason").isNull()).alias("accepted_quotes"),
        *[F.lit(0).cast("bigint").alias(m) for m in measures[2:]],
    )
    prices = decoded_prices(spark, tables_dir).where(F.col("symbol").isNotNull())
    named = news_headlines(spark, tables_dir).select(F.explode(paren_symbols("headline")).alias("_s"))
    posts = PP.listings(spark, tables_dir).where(F.col("post_id").isNotNull() & F.col("title").isNotNull())
    mentions = posts.select("post_id", F.explode(cashtags("title")).alias("_s"))
    stacked = (
        quotes.unionByName(counts(prices, F.col("symbol"), "price_messages", F.count("*")))
        .unionByName(counts(named, F.col("_s"), "news_headlines", F.count("*")))
        .unionByName(counts(mentions, F.col("_s"), "forum_posts", F.count_distinct("post_id")))
    )
    return stacked.groupBy("symbol").agg(*[F.sum(m).alias(m) for m in measures])


def rejects_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received, rejected and emitted by each of the three ingests."""
    quotes = Q.classify_responses(QP.responses(spark, tables_dir)).agg(
        F.count("*").alias("received"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("emitted"),
    )
    news = N.classify_responses(NP.responses(spark, tables_dir)).agg(
        F.count("*").alias("received"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.size("_kept"))), F.lit(0)).cast("bigint").alias("emitted"),
    )
    listings = PP.listings(spark, tables_dir)
    zero = F.lit(0).cast("bigint")
    received = PO.tracked(listings).select("fetch_id").distinct().select(
        F.lit(1).cast("bigint").alias("received"), zero.alias("rejected"), zero.alias("emitted")
    )
    rejected = PO.rejects(listings).select(zero.alias("received"), F.lit(1).cast("bigint").alias("rejected"), zero.alias("emitted"))
    emitted = PO.first_posts(listings).select(zero.alias("received"), zero.alias("rejected"), F.lit(1).cast("bigint").alias("emitted"))
    posts = received.unionByName(rejected).unionByName(emitted).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("received", "rejected", "emitted")]
    )
    return (
        quotes.select(F.lit("quotes").alias("feed"), "*")
        .unionByName(news.select(F.lit("news").alias("feed"), "*"))
        .unionByName(posts.select(F.lit("posts").alias("feed"), "received", "rejected", "emitted"))
    )


def daily_symbol_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, return, news sentiment and forum mentions per symbol and day, written as a table.

    The feeds are put below each other and combined by one aggregate, so a day that
    only one of them knows is kept.
    """
    from tickstream.plans.headlines import symbol_news_sentiment_daily

    root = run_folder(spark, "daily_symbol_mart")
    history_dir, mart_dir = os.path.join(root, "history"), os.path.join(root, "mart")
    # Bars and returns both read the merged history: write it once.
    QP.bar_history(spark, tables_dir).select("symbol", "date", "close", "volume").write.parquet(history_dir)
    history = spark.read.parquet(history_dir)
    day = parse_iso_date("date").alias("day")
    feeds = [
        history.select("symbol", day, "close", "volume"),
        B.daily_returns(history).select("symbol", day, "ret"),
        symbol_news_sentiment_daily(spark, tables_dir).withColumnRenamed("messages", "headlines"),
        PP.ticker_mentions(spark, tables_dir).select("symbol", "day", "posts"),
    ]
    rows = feeds[0]
    for feed in feeds[1:]:
        rows = rows.unionByName(feed, allowMissingColumns=True)
    known = [F.max(c).alias(c) for c in ("close", "volume", "ret")]
    counted = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("headlines", "positive", "negative", "posts")]
    rows.where(F.col("day").isNotNull()).groupBy("symbol", "day").agg(*known, *counted).write.parquet(mart_dir)
    return spark.read.parquet(mart_dir)
