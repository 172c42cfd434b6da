"""Analytics over decoded news-topic headlines and ingested articles.

Headline keys are exact text: case, spaces and Unicode are significant, as in
the keyed sentiment store. Aggregates are decomposable wherever the result
allows it, so the syndicated headline that carries a few percent of all
messages is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import is_blank, normalize_space_case, paren_symbols, word_tokens
from tickstream.operators.alike import similar_pairs
from tickstream.operators.quantiles import exact_percentiles
from tickstream.functions.time import parse_utc_instant, seconds_between, utc_date, utc_month

ORDER = ("timestamp", "partition", "offset")


def _order():
    return F.struct(*[F.col(c) for c in ORDER])


def non_blank(headlines: DataFrame) -> DataFrame:
    return headlines.where(~is_blank("headline"))


def last_write_per_headline(headlines: DataFrame) -> DataFrame:
    """The last message per exact headline by (timestamp, partition, offset), with the write count."""
    winner = F.max_by(F.struct("source", "partition", "offset", "timestamp"), _order())
    return (
        non_blank(headlines)
        .groupBy("headline")
        .agg(winner.alias("w"), F.count("*").alias("writes"))
        .select("headline", "w.source", "w.partition", "w.offset", "w.timestamp", "writes")
    )


def label_counts(labelled: DataFrame, *keys) -> DataFrame:
    return labelled.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("sentiment") == "POSITIVE").alias("positive"),
        F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative"),
    )


def sentiment_daily(labelled: DataFrame) -> DataFrame:
    counts = label_counts(labelled.withColumn("day", utc_date("timestamp")), "day")
    return counts.withColumn("positive_share", F.col("positive") / F.col("messages"))


def sentiment_by_source(labelled: DataFrame) -> DataFrame:
    return label_counts(labelled, "source")


def symbol_sentiment_daily(labelled: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): messages naming the symbol as ``(SYM)`` and their labels."""
    named = labelled.select(
        F.explode(paren_symbols("headline")).alias("symbol"), utc_date("timestamp").alias("day"), "sentiment"
    )
    return label_counts(named, "symbol", "day")


def case_variants(headlines: DataFrame) -> DataFrame:
    rows = headlines.where(F.col("headline").isNotNull()).withColumn("normalized", normalize_space_case("headline"))
    return (
        rows.where(F.col("normalized") != "")
        .groupBy("normalized")
        .agg(F.count_distinct("headline").alias("variants"), F.count("*").alias("messages"))
        .where(F.col("variants") > 1)
    )


def near_duplicates(headlines: DataFrame, threshold: float = 0.8, min_tokens: int = 6) -> DataFrame:
    """Pairs of distinct headlines whose token-set Jaccard similarity is at least ``threshold``."""
    texts = headlines.where(F.col("headline").isNotNull()).select(F.col("headline").alias("text")).distinct()
    pairs = similar_pairs(texts.withColumn("words", F.array_distinct(word_tokens("text"))), threshold, min_tokens)
    return pairs.withColumnsRenamed({"text_a": "headline_a", "text_b": "headline_b"})


def latency(headlines: DataFrame) -> DataFrame:
    """Delay from publication to the topic per source: exact median, 95th percentile, maximum.

    Percentiles are exact nearest-rank values, selected in two passes (see
    :mod:`tickstream.operators.quantiles`), so a dominant outlet is never sorted
    or buffered whole.
    """
    published = parse_utc_instant("published_at")
    rows = headlines.where(published.isNotNull()).select(
        "source", seconds_between(F.col("timestamp"), published).alias("delay")
    )
    pct = exact_percentiles(rows, ["source"], "delay", {"p50": 0.5, "p95": 0.95})
    top = rows.groupBy("source").agg(F.max("delay").alias("max_delay")).withColumnRenamed("source", "_source")
    return pct.join(top, pct["source"].eqNullSafe(top["_source"])).select(
        "source", F.col("n").alias("messages"), "p50", "p95", "max_delay"
    )


def volume_by_source_day(articles: DataFrame) -> DataFrame:
    return (
        articles.withColumn("day", F.substring("published_at", 1, 10))
        .groupBy("source", "day")
        .agg(F.count("*").alias("articles"), F.count_distinct("title").alias("distinct_titles"))
    )


def approx_distinct_per_source_month(headlines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact headlines per (source, UTC month)."""
    return (
        headlines.where(F.col("headline").isNotNull())
        .withColumn("month", utc_month("timestamp"))
        .groupBy("source", "month")
        .agg(F.approx_count_distinct("headline", rsd).alias("distinct_headlines"))
    )
