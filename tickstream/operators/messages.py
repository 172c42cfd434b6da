"""Topic-log messages: de-duplication, decoding, validation and log health reports.

The landed log may hold exact copies of a message; a message is identified by
(topic, partition, offset). Decoders are row-local column expressions (one
``try_parse_json`` per message, then strictly typed field reads) that never drop
a message: a NULL, empty, invalid or non-object value gives all fields NULL.

Decoding runs before de-duplication wherever the output is narrower than the
raw value, so the shuffle that removes copies carries decoded fields, not JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import json as J
from tickstream.functions.frames import computed_once
from tickstream.functions.time import seconds_between
from tickstream.schemas import TOPIC_NEWS, TOPIC_POSTS, TOPIC_PRICES

MESSAGE_KEY = ("topic", "partition", "offset")


def on_topic(log: DataFrame, topic: str) -> DataFrame:
    return log.where(F.col("topic") == topic)


def distinct_messages(df: DataFrame, key=MESSAGE_KEY) -> DataFrame:
    """Keep one row per message; landed copies are identical, so any copy will do."""
    return df.dropDuplicates(list(key))


def message_doc(value: Column | str = "value") -> Column:
    """The value parsed as UTF-8 JSON when it is an object; NULL otherwise (for single use)."""
    doc = J.parse_bytes(value)
    return F.when(J.is_object(doc), doc)


@dataclass(frozen=True)
class Decoder:
    """Typed fields to read from a message object, and the columns made from them."""

    specs: tuple[tuple[str, tuple[str, ...], str], ...]
    outputs: tuple[Column, ...]


def _spec(name: str, kind: str) -> tuple[str, tuple[str, ...], str]:
    return (name, (name,), kind)


def price_decoder(fallback_close: bool = True) -> Decoder:
    """symbol and 32-bit price; ``price``, else ``close`` when ``fallback_close``."""
    specs = (_spec("symbol", "string"), _spec("price", "number")) + ((_spec("close", "number"),) if fallback_close else ())
    price = F.coalesce(F.col("price"), F.col("close")) if fallback_close else F.col("price")
    return Decoder(specs, (F.col("symbol"), price.cast("float").alias("price")))


BAR_FIELDS = ("symbol", "date", "open", "high", "low", "close", "volume")
POST_FIELDS = ("subreddit", "title", "score", "url", "created_utc")


def bar_decoder() -> Decoder:
    """The producer's full daily bar."""
    specs = (
        (_spec("symbol", "string"), _spec("date", "string"))
        + tuple(_spec(f, "number") for f in ("open", "high", "low", "close"))
        + (_spec("volume", "integer"),)
    )
    return Decoder(specs, tuple(F.col(f) for f in BAR_FIELDS))


def headline_decoder() -> Decoder:
    """Headline (the consumer's ``headline``, else the producer's ``title``), source, publish time."""
    specs = (
        _spec("headline", "string"), _spec("title", "string"), _spec("source", "string"), _spec("published_at", "string")
    )
    outputs = (F.coalesce(F.col("headline"), F.col("title")).alias("headline"), F.col("source"), F.col("published_at"))
    return Decoder(specs, outputs)


def post_decoder() -> Decoder:
    specs = (
        _spec("subreddit", "string"), _spec("title", "string"), _spec("score", "integer"), _spec("url", "string"),
        _spec("created_utc", "number"),
    )
    return Decoder(specs, tuple(F.col(f) for f in POST_FIELDS))


def decode(messages: DataFrame, decoder: Decoder, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Project envelope columns ``keep`` plus the decoder's columns.

    The value is parsed once, checked to be an object once, and each field is
    read once, each step in its own projection.
    """
    keep = list(keep)
    raw = messages.select(*keep, J.parse_bytes("value").alias("_raw"))
    docs = raw.select(*keep, F.when(J.is_object("_raw"), F.col("_raw")).alias("_doc"))
    fields = J.with_fields(docs, "_doc", list(decoder.specs), keep)
    return computed_once(fields.select(*keep, *decoder.outputs))


def decode_topic(log: DataFrame, topic: str, decoder: Decoder, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Decode every distinct message of ``topic``."""
    decoded = decode(on_topic(log, topic), decoder, keep)
    return distinct_messages(decoded, ("partition", "offset"))


def prices(log: DataFrame, fallback_close: bool = True) -> DataFrame:
    return decode_topic(log, TOPIC_PRICES, price_decoder(fallback_close))


def bars(log: DataFrame) -> DataFrame:
    return decode_topic(log, TOPIC_PRICES, bar_decoder())


def headlines(log: DataFrame) -> DataFrame:
    return decode_topic(log, TOPIC_NEWS, headline_decoder())


def posts(log: DataFrame) -> DataFrame:
    return decode_topic(log, TOPIC_POSTS, post_decoder())


def value_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def value_kind(value: Column | str = "value", doc: Column | str | None = None) -> Column:
    """null_value, empty_value, bad_utf8, not_json, or the JSON kind object/array/scalar."""
    v = F.col(value) if isinstance(value, str) else value
    d = J.parse_bytes(v) if doc is None else (F.col(doc) if isinstance(doc, str) else doc)
    k = J.kind(d)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) == 0, F.lit("empty_value"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("bad_utf8"))
        .when(d.isNull(), F.lit("not_json"))
        .when(k.startswith("OBJECT"), F.lit("object"))
        .when(k.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def schemaless(log: DataFrame) -> DataFrame:
    """JSON kind and sorted top-level field names of every distinct message."""
    parsed = log.select(*MESSAGE_KEY, "value", J.parse_bytes("value").alias("_doc"))
    classed = parsed.select(*MESSAGE_KEY, "_doc", value_kind("value", "_doc").alias("_cls"))
    invalid = F.col("_cls").isin("empty_value", "bad_utf8", "not_json")
    kind = F.when(invalid, F.lit("invalid")).otherwise(F.col("_cls"))
    fields = F.when(F.col("_cls") == "object", F.array_sort(F.array_distinct(F.map_keys(
        F.try_variant_get("_doc", "$", "map<string,variant>")))))
    return distinct_messages(classed.select(*MESSAGE_KEY, kind.alias("kind"), fields.alias("fields")))


INVALID_CLASSES = ("null_value", "empty_value", "bad_utf8", "not_json", "not_object", "objects")


def classified(log: DataFrame) -> DataFrame:
    """Distinct messages with their validity class (one of ``INVALID_CLASSES``)."""
    parsed = log.withColumn("_doc", J.parse_bytes("value"))
    cls = parsed.withColumn("_cls", value_kind("value", "_doc")).drop("_doc")
    mapped = F.when(F.col("_cls").isin("array", "scalar"), F.lit("not_object"))
    mapped = mapped.when(F.col("_cls") == "object", F.lit("objects")).otherwise(F.col("_cls"))
    return distinct_messages(cls.withColumn("class", mapped).drop("_cls"))


def invalid_report(classified_messages: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("class") == c).alias(c) for c in INVALID_CLASSES]
    return classified_messages.groupBy("topic").agg(F.count("*").alias("messages"), *counts)


def duplicate_report(log: DataFrame) -> DataFrame:
    return (
        log.groupBy(*MESSAGE_KEY)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


LATE_BLOCK = 1 << 16


def late_messages(log: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Messages whose time is before the greatest time at a lower offset of their partition.

    A topic partition can hold billions of messages, so the running maximum is
    never one window over a whole partition. Offsets are cut into blocks of
    ``block``: each block's maximum time is aggregated, a prefix maximum over the
    (few) block rows gives the high water carried into each block, and the
    running maximum inside a block is a window over at most ``block`` rows.
    """
    msgs = distinct_messages(log.select(*MESSAGE_KEY, "timestamp")).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    block_max = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = (
        Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = block_max.select(
        "topic", "partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_carry")
    )
    earlier_rows = (
        Window.partitionBy("topic", "partition", "_block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_hw = msgs.join(carry, ["topic", "partition", "_block"]).withColumn(
        "high_water", F.greatest(F.col("_carry"), F.max("timestamp").over(earlier_rows))
    )
    return with_hw.where(F.col("timestamp") < F.col("high_water")).select(
        *MESSAGE_KEY,
        "timestamp",
        "high_water",
        seconds_between("high_water", "timestamp").alias("lateness_seconds"),
    )


def partition_summary(log: DataFrame) -> DataFrame:
    msgs = distinct_messages(log.select(*MESSAGE_KEY, "timestamp"))
    return (
        msgs.groupBy("topic", "partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic",
            "partition",
            "messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
            "first_ts",
            "last_ts",
        )
    )


def monitor_lines(log: DataFrame) -> DataFrame:
    """``Topic: <topic>, Message: <value as text>``; a NULL value renders as ``null``."""
    text = F.coalesce(value_text("value"), F.lit("null"))
    line = F.concat(F.lit("Topic: "), F.col("topic"), F.lit(", Message: "), text)
    return distinct_messages(log.select(*MESSAGE_KEY, line.alias("line")))
