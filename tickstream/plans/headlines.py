"""Jobs over news-topic headlines and forum-topic titles: sentiment, duplicates, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.sentiment import model_scorer, score_with_lexicon
from tickstream.functions.text import cashtags, is_blank
from tickstream.functions.time import utc_date, utc_hour
from tickstream.operators import bars as B
from tickstream.operators import headlines as H
from tickstream.operators import messages as M
from tickstream.plans import quotes as QP
from tickstream.plans.news import articles
from tickstream.plans.topics import feed_log
from tickstream.sources.landed import read_table


def headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct news-topic messages decoded to headline, source and publish time, with envelope."""
    return M.headlines(feed_log(spark, tables_dir))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def labelled_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank headline messages with their word-list label."""
    rows = H.non_blank(headlines(spark, tables_dir))
    return score_with_lexicon(rows, "headline", lexicon(spark, tables_dir))


def last_write_per_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.last_write_per_headline(headlines(spark, tables_dir))


def headline_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.sentiment_daily(labelled_headlines(spark, tables_dir))


def sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.sentiment_by_source(labelled_headlines(spark, tables_dir))


def symbol_news_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.symbol_sentiment_daily(labelled_headlines(spark, tables_dir))


def classify_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every distinct headline, ingested or on the news topic, by the pretrained classifier."""
    ingested = articles(spark, tables_dir).select(F.col("title").alias("headline"))
    texts = H.non_blank(ingested.union(headlines(spark, tables_dir).select("headline"))).distinct()
    return model_scorer(read_table(spark, tables_dir, "sentiment_model"))(texts, "headline")


def sentiment_model_vs_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct headlines of the news topic get each pair of labels from the classifier and the word list."""
    texts = H.non_blank(headlines(spark, tables_dir)).select("headline").distinct()
    by_model = model_scorer(read_table(spark, tables_dir, "sentiment_model"))(texts, "headline")
    both = score_with_lexicon(by_model.withColumnRenamed("sentiment", "model"), "headline", lexicon(spark, tables_dir))
    return both.groupBy("model", F.col("sentiment").alias("lexicon")).agg(F.count("*").alias("headlines"))


def headline_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.case_variants(headlines(spark, tables_dir))


def headline_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.near_duplicates(headlines(spark, tables_dir), threshold=0.8, min_tokens=6)


def news_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latency(headlines(spark, tables_dir))


def approx_distinct_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_distinct_per_source_month(headlines(spark, tables_dir))


def news_reaction_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's daily headline sentiment next to its return on the next trading bar."""
    daily = symbol_news_sentiment_daily(spark, tables_dir)
    returns = QP.daily_returns(spark, tables_dir)
    return B.next_bar_after(daily, returns)


def headline_topic_clusters(spark: SparkSession, tables_dir: str, topics: int = 20) -> DataFrame:
    """Daily share of each story topic among news-topic messages, topics found by k-means over TF-IDF."""
    from tickstream.operators import topics as TC
    from tickstream.session import run_folder

    messages = H.non_blank(headlines(spark, tables_dir)).select("headline", "timestamp")
    distinct = messages.select("headline").distinct()
    assigned_dir = run_folder(spark, "headline_topics")
    # The fitted assignment is used twice (labels and daily counts): write it once.
    TC.assign_topics(distinct, topics).write.parquet(assigned_dir)
    assigned = spark.read.parquet(assigned_dir)
    daily = TC.daily_topics(messages, assigned)
    return daily.join(TC.topic_labels(assigned), "topic").select(
        "day", "topic", "top_terms", "messages", "headlines", "share"
    )


def forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.posts(feed_log(spark, tables_dir))


def forum_message_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cashtag mentions per symbol and UTC hour, counted from the forum topic."""
    posts = forum_posts(spark, tables_dir).where(F.col("title").isNotNull())
    return (
        posts.select(F.explode(cashtags("title")).alias("symbol"), utc_hour("timestamp").alias("hour"))
        .groupBy("symbol", "hour")
        .agg(F.count("*").alias("messages"))
    )


def forum_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list sentiment of forum titles per community and UTC day."""
    posts = forum_posts(spark, tables_dir).where(~is_blank("title"))
    labelled = score_with_lexicon(posts, "title", lexicon(spark, tables_dir))
    return H.label_counts(labelled.withColumn("day", utc_date("timestamp")), "subreddit", "day")
