"""Intermediate tables of multi-pass jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return it as a table scan.

    Later passes read the files, so the work above is neither repeated nor lost
    with an executor.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_plain_names(df: DataFrame) -> DataFrame:
    """``df`` with its columns named c0, c1 and so on, since functions over batches take no names with dots."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")
