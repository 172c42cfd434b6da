"""News jobs: ingest, rejects, all articles, title scoring and outlet volume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.sentiment import score_with_lexicon
from tickstream.functions.text import is_blank
from tickstream.operators import headlines as H
from tickstream.operators import news as N
from tickstream.schemas import ARTICLE, TOPIC_NEWS
from tickstream.session import run_folder
from tickstream.sinks import tables as T
from tickstream.sinks import topics as P
from tickstream.sources.landed import read_table


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_responses")


def article_messages(articles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Articles as producer messages on the news topic, keyed ``response_id:position``."""
    key = F.concat_ws(":", F.col("response_id").cast("string"), F.col("position").cast("string"))
    return P.messages(articles, TOPIC_NEWS, list(ARTICLE.fieldNames()), key, keep)


def run_news_ingest(spark: SparkSession, landed: DataFrame, out_dir: str) -> DataFrame:
    """Validate responses, keep first five articles all-or-nothing, write rejects, publish."""
    staged = os.path.join(out_dir, "classified")
    N.classify_responses(landed).drop("requested_at").write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    T.write_rejects(N.rejects(classified), os.path.join(out_dir, "rejects"))
    articles = N.accepted_articles(classified)
    P.publish_to_log(article_messages(articles), os.path.join(out_dir, "topics"))
    return articles


def ingest_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole news ingest: first five articles of each valid response, flattened and published."""
    return run_news_ingest(spark, responses(spark, tables_dir), run_folder(spark, "ingest_news"))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the news ingest, without its side effects."""
    return N.accepted_articles(N.classify_responses(responses(spark, tables_dir)))


def news_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.rejects(N.classify_responses(responses(spark, tables_dir)))


def explode_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.explode_articles(responses(spark, tables_dir))


def score_headlines_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ingested titles with their word-list hit counts and label."""
    titles = articles(spark, tables_dir).select(F.col("title").alias("headline")).where(~is_blank("headline")).distinct()
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    return score_with_lexicon(titles, "headline", lexicon).select("headline", "positives", "negatives", "sentiment")


def news_volume_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.volume_by_source_day(articles(spark, tables_dir))
