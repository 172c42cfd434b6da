"""Story clustering: group distinct headlines into topics by their TF-IDF vectors.

Distinct headlines are tokenized (runs of letters a-z, common words removed),
hashed into term-frequency vectors, weighted by IDF, length-normalized and
clustered with Spark ML's distributed k-means. Each topic is labelled by its
most frequent terms, and every message inherits its headline's topic, so the
share of each topic per day shows which stories dominate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import utc_date

DEFAULT_TOPICS = 20
LABEL_TERMS = 5


def topic_model(k: int, seed: int = 42, features: int = 1 << 16) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="headline", outputCol="_words", pattern="[a-z]+", gaps=False, toLowercase=True),
            StopWordsRemover(inputCol="_words", outputCol="_terms"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=features),
            IDF(inputCol="_tf", outputCol="_tfidf"),
            Normalizer(inputCol="_tfidf", outputCol="_features"),
            KMeans(featuresCol="_features", predictionCol="topic", k=k, seed=seed, maxIter=30),
        ]
    )


def assign_topics(distinct_headlines: DataFrame, k: int = DEFAULT_TOPICS, seed: int = 42) -> DataFrame:
    """``headline``, ``topic`` and ``_terms`` for every distinct headline."""
    model = topic_model(k, seed).fit(distinct_headlines)
    return model.transform(distinct_headlines).select("headline", "topic", "_terms")


def topic_labels(assigned: DataFrame, terms: int = LABEL_TERMS) -> DataFrame:
    """Each topic's most frequent terms (ties by term), as one text label."""
    counts = assigned.select("topic", F.explode("_terms").alias("term")).groupBy("topic", "term").count()
    ranked = counts.withColumn(
        "_rk", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("count"), F.col("term")))
    ).where(F.col("_rk") <= terms)
    return ranked.groupBy("topic").agg(
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("_rk", "term"))), lambda x: x["term"])).alias(
            "top_terms"
        )
    )


def daily_topics(messages: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per UTC day and topic: messages, distinct headlines, and share of the day's messages."""
    # Counted before the join, a headline that many messages carry is one row per day.
    daily = messages.groupBy("headline", utc_date("timestamp").alias("day")).agg(F.count("*").alias("messages"))
    tagged = daily.join(assigned.select("headline", "topic"), "headline")
    per_topic = tagged.groupBy("day", "topic").agg(F.sum("messages").alias("messages"), F.count("*").alias("headlines"))
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return per_topic.withColumn("share", F.col("messages") / day_total)
