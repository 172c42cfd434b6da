"""Mix sources to target weights with hash thresholds instead of a sort.

Every document has a fixed pseudo-random position. A source that is to give r
times its words gives each document floor(r) times, and once more the documents
whose position lies under the source's threshold. The threshold is found
from histograms: words are summed by source and hash bucket, running totals show
the bucket in which the budget ends, and only this bucket is divided further.
A larger budget has a higher threshold, so a mix always contains the smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import column, stored

#: A position has LEVELS digits of BITS bits; each refinement reads one more digit.
BITS, LEVELS = 10, 6
#: No document is taken more often than this.
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, budget_share: float, weights: list[float]) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``budget_share`` of all words. A target stops at twice the source's size, and
    what is left over is shared again by weight. The totals alone reach the driver.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = stored(
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))), "source-weights"
    )
    most = MOST_COPIES * F.col("source_size")
    budget = budget_share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(level) >= most
        now, taken, open_weight = weighed.agg(
            F.count_if(capped), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if now == full or not open_weight:
            break
        full, level = now, (budget - (taken or 0)) / open_weight
    return weighed.withColumn("target", F.least(most.cast("double"), F.when(capped, most).otherwise(F.col("weight") * level)))


def thresholds(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the ``threshold`` below which positions hold about ``extra`` words.

    ``rows`` has source, size and position; ``wanted`` has source and extra. Each
    level adds up a histogram of at most 2**BITS buckets per source, of the rows
    in the bucket in which the budget ends. That bucket ends as one document (or
    documents that share a position), taken if this comes nearer to the budget.
    """
    edge = wanted.select("source", "extra", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("under"))
    upto = Window.partitionBy("source").orderBy("bucket")
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        known = edge.select(F.col("source").alias("edge_source"), "extra", "low", "under")
        inside = rows.join(known, F.col("source").eqNullSafe(F.col("edge_source"))).where(
            F.shiftright("position", shift + BITS) == F.shiftright("low", shift + BITS)
        )
        buckets = inside.groupBy("source", "extra", "under", F.shiftright("position", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")
        )
        total = F.col("under") + F.sum("words").over(upto)
        found = F.struct("bucket", "words", "docs", "upto")
        edge = stored(
            buckets.withColumn("upto", total).groupBy("source", "extra")
            .agg(F.coalesce(F.min(F.when(F.col("upto") > F.col("extra"), found)), F.max(found)).alias("end"))
            .select(
                "source", "extra", F.shiftleft("end.bucket", shift).alias("low"),
                (F.col("end.upto") - F.col("end.words")).alias("under"), "end.words", "end.docs",
            ),
            "mixing-thresholds",
        )
        if (edge.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    nearer = F.abs(F.col("under") + F.col("words") - F.col("extra")) < F.abs(F.col("extra") - F.col("under"))
    return edge.select("source", (F.col("low") + F.when(nearer, F.lit(1 << shift)).otherwise(F.lit(0))).alias("threshold"))


def placed(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` with the ``size`` in words and the fixed ``position`` of each document."""
    spot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - BITS * LEVELS)
    return docs.select(
        F.struct(*map(column, docs.columns)).alias("doc"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), spot.alias("position"),
    )


def mixed(
    docs: DataFrame,
    budget_share: float,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of all documents: ``doc`` (the row), size, source_size, target and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to 2. The result is the
    same in every run. Documents without a source form a source of their own; a
    source without words has target 0.
    """
    rows = placed(docs, id_col, text_col, source_col, seed)
    narrow = stored(rows.select("source", "size", "position"), "mixing-positions")
    sources = targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), budget_share, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = stored(
        sources.withColumn("whole", whole.cast("int"))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")),
        "mixing-targets",
    )
    ends = thresholds(narrow, wanted).withColumnRenamed("source", "end_source")
    plan = stored(
        wanted.join(ends, F.col("source").eqNullSafe(F.col("end_source")))
        .select(F.col("source").alias("plan_source"), "source_size", "target", "whole", "threshold"),
        "mixing-plan",
    )
    again = F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc", "size", "source_size", "target", F.least(F.col("whole") + again, F.lit(MOST_COPIES)).alias("copies")
    )


def mix(docs: DataFrame, budget_share: float, weights: list[float], **columns: str) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it."""
    taken = mixed(docs, budget_share, weights, **columns)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
