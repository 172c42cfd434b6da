"""Audit how far the sources of a corpus differ in their words.

Within each language, every source is compared with every other one, and with the
language as a whole, by the triangular discrimination of their smoothed word
probabilities. The comparison of two sources tells which ones overlap or stand apart;
the comparison with the language names the words that mark a source.

Equal texts of a language are collapsed first: their text is kept once with the number
of copies in each source, split into words once, and its counts are weighted. Two sources
are then compared only over words that both hold. All other words have the same
probability in a source that lacks them, so their share follows from how often
each count occurs in the other source.

All arithmetic is on whole numbers: probabilities are in billionths, rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm import blocks
from tickstream.llm.tables import stored

#: A word counts in a language from this many documents on.
MIN_DOCS = 10
#: Words reported for each source.
TOP_TERMS = 10

#: Sums that a task holds before it hands them on.
HELD_SUMS = 400_000

LETTERS = b"abcdefghijklmnopqrstuvwxyz"


def _summed(tables: list[pa.Table]) -> pa.Table:
    """Tables of (lang, source, term, n, docs) added up."""
    keys = ["lang", "source", "term"]
    found = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return found.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, added up within a task as far as it can hold them."""
    held: list[pa.Table] = []
    for table in _piece_counts(batches):
        held.append(table)
        if sum(map(len, held)) > HELD_SUMS:
            held = [_summed(held)]
            if len(held[0]) > HELD_SUMS // 2:
                yield from held.pop().to_batches(10_000)
    if held:
        yield from _summed(held).to_batches(10_000)


def _piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sums of each piece of texts."""
    for piece in blocks.pieces(blocks.folded(batches, LETTERS), blocks.PIECE_BYTES):
        codes, distinct, counts = blocks.words(pa.chunked_array([piece.column("text")]))
        if not len(codes):
            continue
        keys, times = np.unique(np.repeat(np.arange(piece.num_rows), counts) * len(distinct) + codes, return_counts=True)
        row, term = np.divmod(keys, len(distinct))

        copies = piece.column("copies")
        offsets = copies.offsets.to_numpy()
        held = copies.flatten()
        langs = piece.column("lang").take(pc.list_parent_indices(copies)).dictionary_encode()
        sources = held.field("source").dictionary_encode()
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        # A text counts once for each source that holds it, times its copies there.
        each = np.diff(offsets)[row]
        entry = np.arange(each.sum()) + np.repeat(offsets[row] - offsets[0] - (np.cumsum(each) - each), each)
        weight = held.field("n").to_numpy()[entry]
        table = pa.table({"group": group[entry], "term": np.repeat(term, each), "n": np.repeat(times, each) * weight, "docs": weight})
        summed = table.group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")]).combine_chunks()
        lang, source = np.divmod(summed["group"].to_numpy(), len(sources.dictionary))
        columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), distinct.take(summed["term"].chunk(0))]
        yield pa.table([*columns, summed["n_sum"], summed["docs_sum"]], ["lang", "source", "term", "n", "docs"])


def _probability(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed probability in billionths, from 1; exact beyond 64-bit products."""
    whole = [F.col(c).cast("decimal(19,0)") if isinstance(c, str) else c for c in (count, total, terms)]
    scaled = (whole[0] + 2) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, whole[1] + whole[2] * 2) + 1


def _discrimination(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def collapsed(rows: DataFrame) -> DataFrame:
    """Each distinct text of a language once, with its number of copies by source: lang, copies, text.

    Copies are counted on digests. A text that makes up a large part of the corpus
    leaves each task once.
    """
    keyed = rows.select("lang", "source", F.md5(F.col("text").cast("binary")).alias("digest"), "text")
    by_source = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "copies", "text")


def compare_sources(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Rank, for each language and source, the other sources and the source's own words.

    Columns: lang, source, part, item, value, rank. In part ``pair`` the item is another
    source of the language and the value their divergence over all words kept; every
    pair is there, also of sources without any word. In part ``term`` the item is one of
    the ``top_terms`` words that are more likely in the source than in the language. Null
    languages, sources and texts count as empty strings. An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    schema = "lang string, source string, term string, n long, docs long"
    # Both sums below find their rows together after one exchange.
    partial = collapsed(rows).mapInArrow(_term_counts, schema).repartition("lang", "term")
    counted = partial.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    kept = stored(terms.where(F.col("docs") >= min_docs).select("lang", "term", "lang_n", F.inline("held")), "source-terms")

    of_lang = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    sources = rows.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    sources = stored(sources.withColumn("p0", F.when(F.col("terms") > 0, _probability(F.lit(0), "total", "terms")).otherwise(1)), "source-totals")

    scored = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "p0", _probability("n", "total", "terms").alias("p"), _probability("lang_n", "lang_total", "terms").alias("q")
    )
    marks = scored.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _discrimination("p", "q").alias("value"))

    # Each pair's divergence is a sum over the words that both hold, one holds, and neither holds. The words of
    # a source are first taken as if the other one lacked them, which the shared words then correct.
    one, two = (scored.select("lang", "term", *(F.col(c).alias(f"{c}{i}") for c in ("source", "p", "p0"))) for i in (1, 2))
    shared = one.join(two, ["lang", "term"]).where("source1 < source2").select(
        "lang", "source1", "source2",
        (_discrimination("p1", "p2") - _discrimination("p1", "p02") - _discrimination("p01", "p2") + _discrimination("p01", "p02")).alias("value"),
    )
    alike = scored.groupBy("lang", F.col("source").alias("source1"), "p").agg(F.count("*").alias("words"))
    other = sources.select("lang", F.col("source").alias("source2"), F.col("p0").alias("p02"))
    alone = alike.join(other, "lang").where("source1 <> source2").select(
        "lang", F.least("source1", "source2").alias("source1"), F.greatest("source1", "source2").alias("source2"),
        (F.col("words") * _discrimination("p", "p02")).alias("value"),
    )
    first, second = (sources.select("lang", "terms", *(F.col(c).alias(f"{c}{i}") for c in ("source", "own_terms", "p0"))) for i in (1, 2))
    neither = first.join(second.drop("terms"), "lang").where("source1 < source2").select(
        "lang", "source1", "source2", ((F.col("terms") - F.col("own_terms1") - F.col("own_terms2")) * _discrimination("p01", "p02")).alias("value")
    )
    parts = (part.groupBy("lang", "source1", "source2").agg(F.sum("value").alias("value")) for part in (shared, alone, neither))
    pairs = reduce(DataFrame.unionByName, parts).groupBy("lang", "source1", "source2").agg(F.sum("value").alias("value"))
    ways = (F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("source1", "source2"), ("source2", "source1")))
    apart = pairs.select("lang", "value", F.inline(F.array(*ways))).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    best = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return apart.withColumn("rank", F.row_number().over(order)).unionByName(best)
