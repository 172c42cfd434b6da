"""Structured Streaming jobs over the topic log and landed responses.

The same decoders and operators as the batch jobs run on streams:

* ``price job``: price topic -> decode (symbol, 32-bit price) -> append table;
* ``sentiment job``: news topic -> decode headline -> word-list label -> keyed
  last-write-wins table, blank headlines to rejects;
* windowed, sliding and session aggregates, and a per-symbol latest-price state.

Every query has a stable name and its own checkpoint, so a restart resumes from
the committed offsets. Sinks are ``foreachBatch`` writers that replace their
own epoch's output, so a replayed batch never duplicates rows. A failed batch
raises by default (Spark then does not commit it and a restart replays it), or
under ``on_error="quarantine"`` is saved aside while the stream carries on.

Landed copies of a message are removed however late they land. The state holds one
bit per message: each block of ``OFFSET_BLOCK`` offsets of a topic partition has a
bitmap of the offsets seen, so a message that is late by event time is never
discarded either.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickstream.functions.sentiment import lexicon_scorer
from tickstream.functions.text import is_blank
from tickstream.operators import messages as M
from tickstream.schemas import FEED_TOPICS, TOPIC_NEWS, TOPIC_PRICES
from tickstream.sinks import tables as T

log = logging.getLogger("tickstream.streaming")

#: Offsets whose copies are found together; a block's bitmap takes an eighth of this in bytes.
OFFSET_BLOCK = 8192
BatchHook = Callable[[DataFrame, int], None]
BatchWriter = Callable[[DataFrame, int], None]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of one offset block that have not come before."""
    seen = np.zeros(OFFSET_BLOCK, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    for batch in batches:
        place = batch["place"].to_numpy()
        new = ~seen[place] & ~batch["place"].duplicated().to_numpy()
        seen[place] = True
        yield batch[new]
    state.update((np.packbits(seen).tobytes(),))


def distinct_stream(log_stream: DataFrame) -> DataFrame:
    """Each message of a topic-log stream once, by (topic, partition, offset), however late its copies land.

    Numbers and times travel as text, which keeps nulls and microseconds exact in
    Python. Messages without an offset count as copies of each other.
    """
    offset = F.col("offset")
    packed = log_stream.select(
        "topic", F.col("partition").cast("string").alias("partition"),
        F.floor(offset / OFFSET_BLOCK).cast("string").alias("block"),
        F.coalesce(F.pmod(offset, F.lit(OFFSET_BLOCK)), F.lit(0)).cast("int").alias("place"),
        "key", "value", F.unix_micros("timestamp").cast("string").alias("micros"),
    )
    new = packed.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, packed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return new.select(
        "key", "value", "topic", F.col("partition").cast("int").alias("partition"),
        (F.col("block").cast("long") * OFFSET_BLOCK + F.col("place")).alias("offset"),
        F.timestamp_micros(F.col("micros").cast("long")).alias("timestamp"),
    )


def guarded(
    name: str,
    write: Callable[[DataFrame, int], None],
    on_error: str = "raise",
    quarantine_dir: str | None = None,
    before_write: BatchHook | None = None,
    receipts_dir: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer with outcome logging, the error policy and receipts.

    ``raise`` lets the query fail so that a restart replays the batch;
    ``quarantine`` saves the failed batch under ``quarantine_dir/epoch=<n>`` and
    lets the stream continue. With a ``receipts_dir``, the place of every message that the
    writer took is noted there once the write has succeeded.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError(f"unknown error policy {on_error!r}")
    if on_error == "quarantine" and not quarantine_dir:
        raise ValueError("quarantine policy needs a quarantine_dir")

    def run(batch: DataFrame, epoch_id: int) -> None:
        try:
            if before_write is not None:
                before_write(batch, epoch_id)
            if receipts_dir is None:
                write(batch, epoch_id)
            else:
                _write_with_receipts(batch, epoch_id, write, receipts_dir)
            log.info("%s: batch %d written", name, epoch_id)
        except Exception:
            log.exception("%s: batch %d failed", name, epoch_id)
            if on_error == "raise":
                raise
            T.write_epoch(batch, quarantine_dir, epoch_id)
            log.warning("%s: batch %d quarantined under %s", name, epoch_id, quarantine_dir)

    return run


def _write_with_receipts(batch: DataFrame, epoch_id: int, write: BatchWriter, receipts_dir: str) -> None:
    """Write a batch and note its messages; it is held meanwhile, so both see the same rows."""
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(rows, epoch_id)
        T.write_epoch(rows.select("partition", "offset", *(c for c in rows.columns if c == "topic")), receipts_dir, epoch_id)
    finally:
        rows.unpersist()


def feed_log_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream landed topic-log files from ``source_dir`` (optionally only files matching ``glob``)."""
    from tickstream.sources.landed import stream_table

    return stream_table(
        spark, source_dir, "feed_log", glob=glob, max_files_per_trigger=max_files_per_trigger, partitions=partitions
    )


def price_stream(log_stream: DataFrame) -> DataFrame:
    """Distinct price-topic messages decoded to symbol and price (price, else close)."""
    return M.decode(distinct_stream(M.on_topic(log_stream, TOPIC_PRICES)), M.price_decoder())


def headline_stream(log_stream: DataFrame) -> DataFrame:
    return M.decode(distinct_stream(M.on_topic(log_stream, TOPIC_NEWS)), M.headline_decoder())


def _start(df: DataFrame, name: str, checkpoint: str, sink, trigger: dict, output_mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(sink)
    )
    return writer.trigger(**trigger).start()


AVAILABLE_NOW = {"availableNow": True}


def start_price_job(
    prices: DataFrame,
    table_dir: str,
    checkpoint: str,
    name: str = "stream_prices",
    trigger: dict = AVAILABLE_NOW,
    on_error: str = "raise",
    quarantine_dir: str | None = None,
    before_write: BatchHook | None = None,
    writer: BatchWriter | None = None,
    receipts_dir: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of decoded prices to the stored price table.

    ``writer`` takes each batch and its epoch instead, for example to append it to a
    database with :func:`tickstream.sinks.tables.jdbc_append`.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        prices = batch.select("partition", "offset", "symbol", "price")
        if writer is None:
            T.append_table(prices, table_dir, epoch_id)
        else:
            writer(prices, epoch_id)

    sink = guarded(name, write, on_error, quarantine_dir, before_write, receipts_dir)
    return _start(prices, name, checkpoint, sink, trigger)


SENTIMENT_COLUMNS = ["headline", "sentiment", "source", "partition", "offset", "timestamp"]


def sentiment_table(path: str) -> T.KeyedTable:
    return T.KeyedTable(path, "headline", ["timestamp", "partition", "offset"], SENTIMENT_COLUMNS)


def start_sentiment_job(
    headlines: DataFrame,
    words: DataFrame,
    table: T.KeyedTable,
    rejects_dir: str,
    checkpoint: str,
    name: str = "stream_sentiment",
    trigger: dict = AVAILABLE_NOW,
    on_error: str = "raise",
    quarantine_dir: str | None = None,
    before_write: BatchHook | None = None,
    scorer: Callable[[DataFrame], Callable[[DataFrame, str], DataFrame]] = lexicon_scorer,
    receipts_dir: str | None = None,
) -> StreamingQuery:
    """Label headlines and upsert one row per exact headline.

    ``scorer`` makes the scorer from ``words``, a word list or model, once when the job starts. Blank headlines are written
    to ``rejects_dir`` for the epoch instead of the keyed table. The batch feeds
    two writes, so it is persisted for the duration of the sink instead of being
    read and decoded twice.
    """
    score = scorer(words)

    def write(batch: DataFrame, epoch_id: int) -> None:
        blank = is_blank("headline")
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            T.write_epoch(rows.where(blank), rejects_dir, epoch_id)
            table.upsert(score(rows.where(~blank), "headline"), epoch_id)
        finally:
            rows.unpersist()

    sink = guarded(name, write, on_error, quarantine_dir, before_write, receipts_dir)
    return _start(headlines, name, checkpoint, sink, trigger)


def _print_lines(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row.line)


def start_monitor_job(
    log_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    name: str = "monitor_topics",
    trigger: dict = AVAILABLE_NOW,
    print_lines: bool = True,
    receipts_dir: str | None = None,
) -> StreamingQuery:
    """Render every message of the three topics as a line, print it and keep it in a table.

    Lines are printed where they are processed. A malformed message is rendered like any
    other, so it can never stop or restart the monitor.
    """
    spark = log_stream.sparkSession
    msgs = distinct_stream(log_stream.where(F.col("topic").isin(*FEED_TOPICS)))
    text = F.coalesce(M.value_text("value"), F.lit("null"))
    lines = msgs.select(*M.MESSAGE_KEY, F.concat(F.lit("Topic: "), F.col("topic"), F.lit(", Message: "), text).alias("line"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        T.write_epoch(batch, table_dir, epoch_id)
        if print_lines:
            spark.read.parquet(os.path.join(table_dir, f"epoch={epoch_id}")).select("line").foreachPartition(_print_lines)

    return _start(lines, name, checkpoint, guarded(name, write, receipts_dir=receipts_dir), trigger)


def read_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored price table, one row per message."""
    from tickstream.schemas import STORED_PRICE

    return T.read_appended(spark, table_dir, STORED_PRICE)


def read_sentiment(spark: SparkSession, table: T.KeyedTable) -> DataFrame:
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

    schema = StructType(
        [
            StructField("headline", StringType()),
            StructField("sentiment", StringType()),
            StructField("source", StringType()),
            StructField("partition", IntegerType()),
            StructField("offset", LongType()),
            StructField("timestamp", TimestampType()),
        ]
    )
    return table.read(spark, schema)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def keyed_updates_sink(table: T.KeyedTable) -> Callable[[DataFrame, int], None]:
    """Sink for update-mode aggregates: each epoch's changed rows, newest epoch wins per key."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(batch.withColumn("_epoch", F.lit(epoch_id)), epoch_id)

    return write


def start_update_aggregate(
    agg: DataFrame, table: T.KeyedTable, checkpoint: str, name: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    sink = guarded(name, keyed_updates_sink(table))
    return _start(agg, name, checkpoint, sink, trigger, output_mode="update")


def start_complete_aggregate(
    agg: DataFrame, table_dir: str, checkpoint: str, name: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Complete-mode aggregate: every epoch writes the whole result; the newest epoch is current."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        T.write_epoch(batch, table_dir, epoch_id)

    return _start(agg, name, checkpoint, guarded(name, write), trigger, output_mode="complete")


def read_newest_epoch(spark: SparkSession, table_dir: str) -> DataFrame:
    epochs = spark.read.parquet(table_dir)
    newest = epochs.agg(F.max("epoch")).first()[0]
    return spark.read.parquet(os.path.join(table_dir, f"epoch={newest}"))
