"""Connected components, by contracting every component to a star.

Edges point from the larger to the smaller end. A round first links the larger
neighbours of each vertex to its least neighbour, then the smaller ones. Both steps
keep vertices connected and shorten paths by half or more, so the number of rounds
grows with the logarithm of the longest path. Rounds are joins and aggregates; each
one's edges are written to the shared folder, which cuts the lineage. The loop ends when
a round changes nothing: then each vertex points at the least of its component.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``vertex`` and ``component`` (its least vertex) of every end of ``edges`` (src, dst).

    Loops and repeated edges are allowed; edges with a null end are ignored.
    """
    spark = edges.sparkSession
    state = None
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    current = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    for turn in count():
        path = os.path.join(work_dir, f"round={turn}")
        current.distinct().write.parquet(path)
        current = spark.read.parquet(path)
        previous, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = smaller.unionByName(least.withColumnRenamed("m", "v"))
    members = current.unionByName(current.select(F.col("v").alias("u"), "v")).unionByName(loops)
    return members.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component"))


def star_edges(symbol_sets: DataFrame) -> DataFrame:
    """An edge from each symbol of a set to the set's least symbol, a loop for the least one itself."""
    sets = symbol_sets.select(F.array_distinct("symbols").alias("s"))
    return sets.select(F.explode("s").alias("src"), F.array_min("s").alias("dst")).distinct()


def co_mention_components(symbol_sets: DataFrame, work_dir: str) -> DataFrame:
    """One row per symbol: its component (least reachable symbol) and the component size."""
    found = components(star_edges(symbol_sets), work_dir)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("vertex").alias("symbol"), "component", "size")
