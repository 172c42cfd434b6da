"""A feed service: the price job, the sentiment job and the topic monitor on one growing log.

The three jobs run side by side in one session and keep everything in one folder: their
tables, checkpoints and receipts. A service that is started again on the same folder goes
on where the last one stopped. Receipts tell which messages each job has handed over,
so that a log can be accounted for message by message.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.schemas import FEED_TOPICS, TOPIC_NEWS, TOPIC_PRICES
from tickstream.streaming import jobs as S

#: Keep following the log; a new batch starts as soon as messages have landed and the last batch is done.
FOLLOW = {"processingTime": "1 second"}
#: The topics that each job reads.
JOBS = {"prices": (TOPIC_PRICES,), "sentiment": (TOPIC_NEWS,), "monitor": FEED_TOPICS}


def start_service(
    log_stream: DataFrame,
    words: DataFrame,
    folder: str,
    trigger: dict = FOLLOW,
    price_writer: S.BatchWriter | None = None,
    print_lines: bool = True,
) -> list[StreamingQuery]:
    """Start the three jobs on ``log_stream``, from its earliest message or where ``folder`` left off.

    ``price_writer`` takes each batch of prices and its number in place of the price table.
    A batch that was cut off comes again under its old number.
    """
    at = lambda *parts: os.path.join(folder, *parts)
    kept = lambda job: {"checkpoint": at("checkpoints", job), "receipts_dir": at("receipts", job), "name": f"service_{job}", "trigger": trigger}
    return [
        S.start_price_job(S.price_stream(log_stream), at("stock_prices"), writer=price_writer, **kept("prices")),
        S.start_sentiment_job(
            S.headline_stream(log_stream), words, S.sentiment_table(at("stock_news_sentiment")), at("rejects"), **kept("sentiment")
        ),
        S.start_monitor_job(log_stream, at("lines"), print_lines=print_lines, **kept("monitor")),
    ]


def catch_up(queries: list[StreamingQuery]) -> None:
    """Wait until every job has handled all messages that have landed."""
    for query in queries:
        query.processAllAvailable()


def stop_service(queries: list[StreamingQuery]) -> None:
    """Stop all jobs once they have handled what has landed."""
    catch_up(queries)
    for query in queries:
        query.stop()


def account(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """For each job and topic partition: messages of the log, messages delivered, and messages delivered more than once.

    Landed copies are one message. A message counts as delivered once its batch was written.
    """
    rows = []
    for job, topics in JOBS.items():
        sent = spark.read.parquet(os.path.join(folder, "receipts", job))
        topic = F.col("topic") if "topic" in sent.columns else F.lit(topics[0])
        rows.append(sent.select(F.lit(job).alias("job"), topic.alias("topic"), "partition", "offset", F.lit(0).alias("landed"), F.lit(1).alias("sent")))
        landed = log.where(F.col("topic").isin(*topics))
        rows.append(landed.select(F.lit(job).alias("job"), "topic", "partition", "offset", F.lit(1).alias("landed"), F.lit(0).alias("sent")))
    messages = reduce(DataFrame.unionByName, rows).groupBy("job", "topic", "partition", "offset").agg(
        F.max("landed").alias("landed"), F.sum("sent").alias("sent")
    )
    return messages.groupBy("job", "topic", "partition").agg(
        F.sum("landed").cast("long").alias("messages"), F.count_if(F.col("sent") > 0).alias("delivered"), F.count_if(F.col("sent") > 1).alias("repeated")
    )
