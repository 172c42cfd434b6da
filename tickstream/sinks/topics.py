"""Publishing records as messages on topics.

Two transports share one message layout (Spark's Kafka columns):

* Kafka, through Spark's Kafka sink: ``kafka_options`` builds the options;
* a topic log folder partitioned by ``topic``, for deployments without a broker and for
  tests. Partitions and offsets are a broker's work, so messages in a folder have none.

Each record is encoded to UTF-8 JSON with nulls written out. The producer adds a
``record_key`` header naming the source row, so a consumer can trace a message
back to the landed input. A failed write raises, failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.json import encode
from tickstream.schemas import PUBLISHED_TOPIC_LOG


def messages(records: DataFrame, topic: str, fields: list[str], record_key: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per record: ``topic``, ``record_key``, the JSON ``value`` bytes and any ``keep`` columns."""
    value = encode(F.struct(*[F.col(f) for f in fields]))
    return records.select(
        F.lit(topic).alias("topic"), record_key.cast("string").alias("record_key"), value.alias("value"), *keep
    )


def kafka_options(bootstrap_servers: str, **extra: str) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    opts.update(extra)
    return opts


def _headers() -> Column:
    return F.array(F.struct(F.lit("record_key").alias("key"), F.col("record_key").cast("binary").alias("value")))


def publish_kafka(msgs: DataFrame, bootstrap_servers: str, **extra: str) -> None:
    """Write messages with Spark's Kafka sink (needs the Kafka connector on the classpath)."""
    out = msgs.select("topic", "value", _headers().alias("headers"))
    out.write.format("kafka").options(**kafka_options(bootstrap_servers, **extra)).save()


def publish_to_log(msgs: DataFrame, log_dir: str, epoch_id: int = 0) -> None:
    """Write messages to a topic log folder as one epoch, partitioned by topic.

    A streaming micro-batch passes its number; a replay replaces what it had written.
    """
    msgs.select(
        F.lit(None).cast("binary").alias("key"), "value", "topic", F.current_timestamp().alias("timestamp"), _headers().alias("headers")
    ).write.mode("overwrite").partitionBy("topic").parquet(os.path.join(log_dir, f"epoch={epoch_id}"))


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a topic log folder written by :func:`publish_to_log`."""
    return spark.read.schema(PUBLISHED_TOPIC_LOG).parquet(log_dir).drop("epoch")


def header(name: str) -> Column:
    """Value of header ``name`` as text."""
    match = F.filter("headers", lambda h: h["key"] == name)
    return F.try_element_at(match, F.lit(1))["value"].cast("string")
