"""Forum jobs: ingest, rejects, listing unions and mention analytics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.time import parse_iso_date
from tickstream.operators import graph as G
from tickstream.operators import posts as PO
from tickstream.functions.text import cashtags
from tickstream.plans import quotes as QP
from tickstream.schemas import POST, TOPIC_POSTS
from tickstream.session import run_folder
from tickstream.sinks import tables as T
from tickstream.sinks import topics as P
from tickstream.sources.landed import read_table


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_listings")


def post_messages(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Posts as producer messages on the forum topic, keyed ``fetch_id:subreddit:rank``."""
    key = F.concat_ws(":", F.col("fetch_id").cast("string"), F.col("subreddit"), F.col("rank").cast("string"))
    return P.messages(posts, TOPIC_POSTS, list(POST.fieldNames()), key, keep)


def run_post_ingest(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    T.write_rejects(PO.rejects(landed), os.path.join(out_dir, "rejects"))
    staged = os.path.join(out_dir, "posts")
    PO.first_posts(landed).write.mode("overwrite").parquet(staged)
    posts = spark.read.parquet(staged)
    P.publish_to_log(post_messages(posts), os.path.join(out_dir, "topics"))
    return posts


def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole forum ingest: first five posts per tracked community of each complete fetch."""
    return run_post_ingest(spark, listings(spark, tables_dir), run_folder(spark, "ingest_posts"))


def first_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the forum ingest, without its side effects."""
    return PO.first_posts(listings(spark, tables_dir))


def post_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.rejects(listings(spark, tables_dir))


def union_post_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.union_listings(listings(spark, tables_dir))


def post_score_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.score_leaders(listings(spark, tables_dir), 5)


def crosspost_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.crosspost_urls(listings(spark, tables_dir))


def community_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.community_activity_daily(listings(spark, tables_dir))


def ticker_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PO.ticker_mentions(listings(spark, tables_dir))


def mention_vs_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cashtag mentions next to the same day's close-to-close return."""
    mentions = ticker_mentions(spark, tables_dir)
    returns = QP.daily_returns(spark, tables_dir).select("symbol", parse_iso_date("date").alias("day"), "ret")
    return mentions.join(returns.where(F.col("day").isNotNull()), ["symbol", "day"]).select("symbol", "day", "posts", "ret")


def co_mention_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of tickers mentioned together in one title."""
    titles = listings(spark, tables_dir).where(F.col("title").isNotNull())
    return G.co_mention_components(titles.select(cashtags("title").alias("symbols")), run_folder(spark, "co_mentions"))
