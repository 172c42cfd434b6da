"""Table sinks: append-only tables, reject records and a keyed last-write-wins table.

* ``append_table``: the stored price table. Each micro-batch is written to its
  own ``epoch=<n>`` folder with overwrite, so replaying a batch after a failure
  replaces its earlier partial output instead of repeating rows.
* ``jdbc_append``: the same batch written to any JDBC table, for deployments
  with a SQL database (at-least-once: expose offsets so readers can dedupe).
* ``KeyedTable``: last write wins. Each batch is reduced to one row per key and written
  as its epoch; reading reduces the epochs by the same rule.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest ``version=<n>`` folder of a versioned table; None when there is none yet."""
    try:
        versions = spark.read.parquet(table_dir).select("version").distinct().collect()
    except AnalysisException:
        return None
    return max((r.version for r in versions), default=None)


def write_epoch(batch: DataFrame, table_dir: str, epoch_id: int) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"epoch={epoch_id}"))


def append_table(batch: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Append one micro-batch; a replay of ``epoch_id`` overwrites its own folder."""
    write_epoch(batch, table_dir, epoch_id)


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_dir).drop("epoch")


def jdbc_append(batch: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 10_000) -> None:
    """Append a batch to a JDBC table with batched inserts from every task."""
    opts = dict(properties)
    opts.setdefault("batchsize", str(batchsize))
    batch.write.format("jdbc").option("url", url).option("dbtable", table).options(**opts).mode("append").save()


def write_rejects(rejects: DataFrame, rejects_dir: str) -> None:
    """Reject records, one folder per feed (re-running a feed replaces its rejects)."""
    rejects.write.mode("overwrite").partitionBy("feed").option("partitionOverwriteMode", "dynamic").parquet(rejects_dir)


class KeyedTable:
    """Last-write-wins table keyed by ``key`` (one column or several); ``order`` decides which write is last."""

    def __init__(self, path: str, key: str | list[str], order: list[str], columns: list[str]):
        self.path = path
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = order
        self.columns = columns

    def _reduce(self, rows: DataFrame) -> DataFrame:
        value_cols = [c for c in rows.columns if c not in self.keys]
        order: Column = F.struct(*[F.col(c) for c in self.order])
        winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order)
        return rows.groupBy(*self.keys).agg(winner.alias("_w")).select(*self.keys, *[F.col(f"_w.{c}") for c in value_cols])

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        """Write a batch, reduced to one row per key, as epoch ``epoch_id``."""
        write_epoch(self._reduce(batch.select(*self.columns)), self.path, epoch_id)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current table: the last write of each key."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return self._reduce(reader.parquet(self.path).select(*self.columns))
