"""Exact de-duplication of texts, with frequent texts split off before the shuffle.

Two texts are equal when they agree after every run of ASCII white space is
replaced by one space; null counts as empty. Each text is reduced to its SHA-256
digest. A Misra-Gries summary per partition finds the digests that may hold a
sizeable share of all rows. Those few are counted exactly, and their winners
are broadcast, so that a text copied into a third of the corpus is settled
where its rows are read. Only the other digests, none of which is frequent, are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import column, stored

#: A digest with at least this share of the rows is frequent. At most ``2 / FREQUENT_SHARE`` digests are broadcast.
FREQUENT_SHARE = 0.001


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(normalised(text).cast("binary"), 256)


def misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce counts to at most ``counters`` entries, each too low by at most total / (counters + 1)."""
    if len(counts) <= counters:
        return counts
    largest = counts.sort_values(ascending=False)
    kept = largest.iloc[:counters] - largest.iloc[counters]
    return kept[kept > 0]


def frequent_candidates(rows: DataFrame, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Values of ``key`` that include every value with at least ``share`` of the rows.

    The summaries of the partitions are added up. Their errors add up to at most
    half of ``share``, so at most ``2 / share`` values are returned.
    """
    counters = round(2 / share)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, seen = pd.Series(dtype="int64"), 0
        for batch in batches:
            seen += len(batch)
            summary = misra_gries(summary.add(batch["k"].value_counts(), fill_value=0).astype("int64"), counters)
        if seen:
            yield pd.DataFrame({"k": [*summary.index, None], "n": [*summary, 0], "seen": [0] * len(summary) + [seen]})

    keys = rows.select(F.col(key).cast("string").alias("k"))
    summaries = stored(keys.mapInPandas(summarise, "k string, n long, seen long"), "frequent-digests")
    total = summaries.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    return (
        summaries.where("k IS NOT NULL").groupBy(F.col("k").alias(key)).agg(F.sum("n").alias("n"))
        .where(F.col("n") >= share * total / 2).where("n > 1").select(key)
    )


def first_copies(rows: DataFrame, id_col: str, digest_col: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Add ``keep_id`` (smallest id with the same digest) and ``group_size`` to each row.

    ``rows`` is read several times and should be a narrow stored table. A group
    without any id has a null ``keep_id``.
    """
    candidates = frequent_candidates(rows, digest_col, share)
    summary = [F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = stored(rows.join(F.broadcast(candidates), digest_col).groupBy(digest_col).agg(*summary), "frequent-winners")
    frequent = rows.join(F.broadcast(winners), digest_col)
    others = rows.join(F.broadcast(winners.select(digest_col)), digest_col, "left_anti")
    return frequent.unionByName(others.join(others.groupBy(digest_col).agg(*summary), digest_col))


def copy_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Rows that repeat the kept id with the same text all count as kept; an
    empty table gives no rows.
    """
    digests = stored(docs.select(id_col, text_digest(F.col(text_col)).alias("text_sha256")), "text-digests")
    return first_copies(digests, id_col, "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, the one with the smallest id.

    All columns are kept as they are. Null ids come after all others. Copies of
    frequent texts are dropped where they are read; one row for each partition
    and frequent text at most reaches the shuffle with the winner's id.
    """
    digest, keep, place = "__digest", "__keep_id", "__place"
    digests = stored(docs.select(id_col, text_digest(F.col(text_col)).alias(digest)), "text-digests")
    candidates = frequent_candidates(digests, digest)
    winners = stored(
        digests.join(F.broadcast(candidates), digest).groupBy(digest).agg(F.min(id_col).alias(keep)), "frequent-winners"
    )
    rows = docs.withColumn(digest, text_digest(F.col(text_col))).join(F.broadcast(winners), digest, "left")
    rest = rows.where(F.col(keep).isNull() | (F.col(id_col) == F.col(keep)))
    first = Window.partitionBy(digest).orderBy(F.col(id_col).asc_nulls_last())
    return rest.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1).select(*map(column, docs.columns))
