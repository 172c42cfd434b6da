"""Topic readers for deployments with a Kafka broker.

Spark's Kafka source yields the same columns as the landed topic log (``key,
value, topic, partition, offset, timestamp``), so every decoder and stream job
in this library runs unchanged on either. These builders only set options;
the Kafka connector must be on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.schemas import TOPIC_LOG


def kafka_options(
    bootstrap_servers: str,
    topics: list[str] | tuple[str, ...],
    starting: str | dict[str, dict[int, int]] = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting`` is ``earliest``, ``latest`` or explicit offsets per topic and
    partition. ``min_partitions`` splits large topic partitions over more tasks;
    ``max_offsets_per_trigger`` bounds one micro-batch.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics)}
    if isinstance(starting, dict):
        opts["startingOffsets"] = json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in starting.items()})
    else:
        opts["startingOffsets"] = starting
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_LOG.fields])


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics, **kwargs) -> DataFrame:
    """Subscribe to ``topics`` as a stream in the topic-log layout."""
    opts = kafka_options(bootstrap_servers, topics, **kwargs)
    return _envelope(spark.readStream.format("kafka").options(**opts).load())


def kafka_replay(spark: SparkSession, bootstrap_servers: str, topics, starting="earliest") -> DataFrame:
    """Bounded read of ``topics`` from ``starting`` to the current end, for batch jobs."""
    opts = kafka_options(bootstrap_servers, topics, starting)
    opts["endingOffsets"] = "latest"
    return _envelope(spark.read.format("kafka").options(**opts).load())
