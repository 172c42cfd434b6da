"""Draw the documents most like a target text collection, by importance resampling.

Words are hashed into a fixed number of buckets. A bucket's gain is the log ratio of
its smoothed shares in the target and in the corpus, in thousandths; a document weighs as
much as the mean gain of its words. Keyed Gumbel noise turns the highest scores into a
random draw in proportion to the weights, and the same seed repeats it.

Ranks are exact and no task sorts more than its share. Each task sorts its own rows
into a run. Rows at regular places of all runs give splitters that cut the order into
segments of nearly equal size. Counts per segment tell where each begins, so that only
segments reaching into the draw are exchanged and merged. Splitters also compare the
place in the run, which parts even rows that are equal in score and id.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickstream.llm import blocks
from tickstream.llm.tables import stored

#: Buckets of hashed features.
BUCKETS = 10_000
#: Documents of fewer words are not drawn.
MIN_WORDS = 20
#: Percentage of the eligible documents that is drawn.
PERCENT = 10
SEED = 2024
#: Regular samples that splitters are chosen from; one more for each run at most.
SAMPLES = 100_000

LETTERS_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
ORDER = ["loss", "id", "run", "place"]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of texts with the buckets of their words and the number of words of each text."""
    for piece in blocks.pieces(blocks.folded(batches, LETTERS_DIGITS), blocks.PIECE_BYTES):
        codes, distinct, counts = blocks.words(pa.chunked_array([piece.column("text")]))
        buckets = np.array([crc32(word.as_buffer()) % BUCKETS for word in distinct], np.int64)
        yield piece, buckets[codes], counts


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket's features in a table with the single column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, buckets, _ in _features(batches):
            total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in found:
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of each bucket in target and corpus, in thousandths, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(id_col: Column, seed: int = SEED) -> Column:
    """Gumbel noise of an id in thousandths, rounded down; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _segments(splitters: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """How many splitters are not above each row; both are lists of columns in order of weight."""
    keys = [np.concatenate(both) for both in zip(splitters, columns)]
    order, known = np.lexsort(keys[::-1]), len(splitters[0])
    below = np.empty(len(order), np.int64)
    below[order] = np.cumsum(order < known)
    return below[known:]


def ranked(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Rank the first ``percent`` of ``rows`` (id, loss, other columns) by loss, then id; the others get null."""
    spark = rows.sparkSession

    def schema(*added: str) -> StructType:
        return StructType([*rows.schema, *(StructField(name, LongType()) for name in added)])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            run, places = np.full(batch.num_rows, TaskContext.get().partitionId()), np.arange(place, place + batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(run), pa.array(places)], [*batch.schema.names, "run", "place"])
            place += batch.num_rows

    runs = stored(rows.sortWithinPartitions("loss", "id").mapInArrow(numbered, schema("run", "place")), "sorted-runs")
    total = runs.count()
    drawn = total * percent // 100

    samples = sorted(map(tuple, runs.where(F.col("place") % max(1, total // SAMPLES) == 0).select(*ORDER).collect()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = [samples[len(samples) * i // parts] for i in range(1, parts)] if samples else []
    splitters = [np.array([s[i] for s in chosen], np.int64) for i in range(len(ORDER))]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = _segments(splitters, [batch.column(c).to_numpy() for c in ORDER])
            yield batch.append_column("segment", pa.array(segment))

    cut = stored(runs.mapInArrow(split, schema("run", "place", "segment")), "cut-runs")
    sizes = dict(cut.groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(parts - 1))])
    reached = int(np.sum(before < drawn))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            rank = before[batch.column("segment").to_numpy()] + done + np.arange(1, batch.num_rows + 1)
            yield batch.append_column("rank", pa.array(rank, mask=rank > drawn))
            done += batch.num_rows

    exchanged = cut.where(F.col("segment") < reached).repartitionById(max(1, reached), F.col("segment").cast("int"))
    first = exchanged.sortWithinPartitions(*ORDER).mapInArrow(merged, schema("run", "place", "segment", "rank"))
    rest = cut.where(F.col("segment") >= reached).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select(*rows.columns, "rank")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and rank those drawn.

    Columns: the id, ``n_features``, ``weight``, ``score`` and ``rank``, which is null unless the
    document is drawn. Words are runs of letters and digits; null and empty texts have
    none and weigh 0. Ids are integers; a null id comes after all others. Repeated rows are
    ranked one by one. Both tables can be empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(texts.select("text")), bucket_counts(target.select(F.col(text_col).alias("text"))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, buckets, counts in _features(batches):
            upto = np.concatenate([[0], np.cumsum(gain[buckets])])
            ends = np.cumsum(counts)
            weight = (upto[ends] - upto[ends - counts]) // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(counts), pa.array(weight)], ["id", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, "id long, n_features long, weight long").withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    scored = stored(weighed, "resampling-scores")
    eligible = F.col("n_features") >= min_words
    last = F.lit((1 << 63) - 1)
    order = scored.where(eligible).select(F.coalesce("id", last).alias("id"), (-F.col("score")).alias("loss"), F.col("id").alias("named"), "n_features", "weight", "score")
    drawn = ranked(order, percent).withColumn("id", F.col("named"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(*columns))
