"""DataFrame helpers that shape how Catalyst places expensive per-row work.

Both use an always-true filter on the task id. Because the task id is
non-deterministic, Catalyst neither merges that filter with others nor pushes
later filters through it, which gives two guarantees a plain plan lacks:

* :func:`spread`: work after a round-robin repartition really runs on every
  core, instead of a filter carrying it back into the scan task;
* :func:`computed_once`: a filter on a parsed or classified column reads the
  column, instead of Catalyst substituting (and recomputing) the whole
  parse inside the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _barrier(df: DataFrame) -> DataFrame:
    return df.where(F.spark_partition_id() >= 0)


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters above ``df``'s projections, so expensive columns are computed once."""
    return _barrier(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer splits than there are cores.

    Parsing landed JSON is CPU-bound per row. A landed table in a few large
    files (or one row group) scans as a few tasks, which would leave most of the
    cluster idle; then the rows are dealt round-robin over the default
    parallelism. A scan of many files already has enough splits and is left as
    is, so no shuffle is added at scale.
    """
    target = cores(df.sparkSession)
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    if splits >= target:
        return df
    return _barrier(df.repartition(target))


def cores(spark) -> int:
    """The session's default parallelism (the configured value where no SparkContext is reachable)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "8"))
