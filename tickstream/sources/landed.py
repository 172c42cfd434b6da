"""Readers for landed tables (API responses, listings, the topic log, the lexicon).

Each table is read with its declared schema, as a bounded DataFrame or as a
stream of landed files. Paths are always arguments; nothing here knows where a
deployment keeps its data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickstream.functions.frames import spread
from tickstream.schemas import LANDED_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of landed table ``name`` under ``tables_dir`` (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that only landed table ``name`` matches, be it one file or a folder of files.

    A stream takes a folder by its path, but a single file only by a pattern.
    """
    return table_path(tables_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read landed table ``name`` with its declared schema."""
    df = spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if spread_rows else df


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream landed files of table ``name`` from folder ``path``.

    New files dropped into ``path`` are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds the work of one batch. ``partitions``
    deals each batch's rows round-robin over that many tasks, for feeds landed
    as a few large files whose parsing would otherwise run on a few cores.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.parquet(path)
    return df.repartition(partitions) if partitions else df
