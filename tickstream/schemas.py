"""Declared schemas of landed inputs, topic messages and stored records.

Every reader in the library passes one of these schemas explicitly, so no job
ever infers a schema from data, and writers and readers share one definition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed API responses and forum listings.
QUOTE_RESPONSES = _struct(
    ("response_id", LongType()),
    ("symbol", StringType()),
    ("requested_at", TimestampType()),
    ("body", StringType()),
)

NEWS_RESPONSES = _struct(
    ("response_id", LongType()),
    ("search_term", StringType()),
    ("requested_at", TimestampType()),
    ("body", StringType()),
)

POST_LISTINGS = _struct(
    ("fetch_id", LongType()),
    ("subreddit", StringType()),
    ("rank", LongType()),
    ("post_id", StringType()),
    ("title", StringType()),
    ("score", LongType()),
    ("url", StringType()),
    ("created_utc", DoubleType()),
    ("fetch_error", StringType()),
    ("fetched_at", TimestampType()),
)

# Message log of the feed topics, in the column layout of Spark's Kafka source.
TOPIC_LOG = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

HEADER = _struct(("key", StringType()), ("value", BinaryType()))

# The log as this library publishes it: no places yet, and Kafka-style headers,
# where the producer records which source row a message came from.
PUBLISHED_TOPIC_LOG = StructType(
    [f for f in TOPIC_LOG.fields if f.name not in ("partition", "offset")] + [StructField("headers", ArrayType(HEADER), True)]
)

SENTIMENT_LEXICON = _struct(("term", StringType()), ("polarity", StringType()))
SENTIMENT_MODEL = _struct(("token", StringType()), ("vector", ArrayType(DoubleType())))

LANDED_SCHEMAS = {
    "quote_responses": QUOTE_RESPONSES,
    "news_responses": NEWS_RESPONSES,
    "post_listings": POST_LISTINGS,
    "feed_log": TOPIC_LOG,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sentiment_model": SENTIMENT_MODEL,
}

# Records the producer publishes, one JSON object per message.
BAR = _struct(
    ("symbol", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

ARTICLE = _struct(
    ("title", StringType()),
    ("source", StringType()),
    ("published_at", StringType()),
    ("url", StringType()),
)

POST = _struct(
    ("subreddit", StringType()),
    ("title", StringType()),
    ("score", LongType()),
    ("url", StringType()),
    ("created_utc", DoubleType()),
)

# Records the consumer stores.
STORED_PRICE = _struct(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("symbol", StringType()),
    ("price", FloatType()),
)

REJECT = _struct(
    ("feed", StringType()),
    ("record_id", LongType()),
    ("reason", StringType()),
    ("details", StringType()),
)

# Topic names and the communities the forum ingest tracks.
TOPIC_PRICES = "stock_prices"
TOPIC_NEWS = "stock_news"
TOPIC_POSTS = "stock_reddit"
FEED_TOPICS = (TOPIC_PRICES, TOPIC_NEWS, TOPIC_POSTS)
TRACKED_COMMUNITIES = ("stocks", "wallstreetbets")
DEFAULT_SYMBOL = "IBM"
