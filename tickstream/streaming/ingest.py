"""Incremental quote ingest over landed response files, as a restartable stream.

Each micro-batch of newly landed responses gets exactly the rules of the batch
ingest. The batch's classified rows, rejects, bars and published messages are
written to that epoch's own folders, replaced on replay, so a restart after a
failure or stop neither loses nor repeats a response, a reject or a message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import quotes as Q
from tickstream.plans.quotes import bar_messages
from tickstream.sinks import tables as T
from tickstream.sinks import topics as P
from tickstream.sources.landed import stream_table
from tickstream.streaming.jobs import AVAILABLE_NOW, BatchHook, _start, guarded


def quote_response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, "quote_responses", max_files_per_trigger=max_files_per_trigger)


def start_quote_ingest(
    responses: DataFrame,
    out_dir: str,
    checkpoint: str,
    name: str = "ingest_quotes_stream",
    trigger: dict = AVAILABLE_NOW,
    on_error: str = "raise",
    before_write: BatchHook | None = None,
) -> StreamingQuery:
    spark = responses.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        staged = os.path.join(out_dir, "classified", f"epoch={epoch_id}")
        Q.classify_responses(batch).drop("requested_at").write.mode("overwrite").parquet(staged)
        classified = spark.read.parquet(staged)
        T.write_epoch(Q.rejects(classified), os.path.join(out_dir, "rejects"), epoch_id)
        bars = Q.accepted_bars(classified)
        T.write_epoch(bars, os.path.join(out_dir, "bars"), epoch_id)
        P.publish_to_log(bar_messages(bars), os.path.join(out_dir, "topics"), epoch_id=epoch_id)

    quarantine = os.path.join(out_dir, "quarantine") if on_error == "quarantine" else None
    return _start(responses, name, checkpoint, guarded(name, write, on_error, quarantine, before_write), trigger)


def read_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "bars")).drop("epoch")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects")).drop("epoch")
