"""Exact top-k search by inner product over an impact-ordered index.

Vectors are held as whole numbers, floor(256 * x). In every index block, each
dimension has a posting list sorted by quantised value. A query takes segments of
the lists of all dimensions together, highest impact first, and adds them to
running scores. After each round the bounds of what is still to come prove which vectors
can be among the best; the search ends early only when few enough are left. These are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import stored

#: Vectors of one index block, and queries that meet it at a time.
INDEX_ROWS, QUERY_ROWS = 16_384, 256
#: Width of a quantisation level.
WIDTH = 4
#: Rounds of segments from the highest to the lowest impact.
ROUNDS = 8

PACK = "block long, ids binary, vectors binary, dims int"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of floor(256 * x); vectors that are null or hold null or non-finite parts are left out."""
    x = lambda v: v.cast("double")
    finite = lambda v: v.isNotNull() & ~F.isnan(x(v)) & (F.abs(x(v)) != float("inf"))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    return usable.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda v: F.floor(x(v) * 256).cast("long")).alias("vector"),
    )


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors as one matrix; shorter vectors are filled up with zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= size:
                rows = pd.concat(held)
                yield _matrix(rows[:size])
                held = [rows[size:]]
        if held and len(rows := pd.concat(held)):
            yield _matrix(rows)

    return vectors.mapInPandas(pack, PACK)


def _matrix(rows: pd.DataFrame) -> pd.DataFrame:
    dims = max(map(len, rows["vector"]))
    matrix = np.zeros((len(rows), dims), np.int64)
    for row, vector in zip(matrix, rows["vector"]):
        row[: len(vector)] = vector
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame({"block": [0], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()], "dims": [dims]})


def _numbered(packs: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Stored packs with block numbers from 0; the ids of the packs alone are ranked."""
    table = stored(packs.withColumn("block", F.monotonically_increasing_id()), name)
    order = Window.orderBy("block")
    ranks = table.select("block", (F.row_number().over(order) - 1).cast("long").alias("number"))
    return table.join(ranks, "block").drop("block").withColumnRenamed("number", "block"), table.count()


class ImpactIndex:
    """Posting lists of a block of vectors, one per dimension, sorted by quantised value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        levels = vectors // WIDTH
        self.postings = np.argsort(levels, axis=0, kind="stable").T.copy()
        self.levels = np.take_along_axis(levels.T, self.postings, axis=1)

    def best(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest (score, id) of different ids, equal scores by smaller id, without ``own_id``."""
        own = int(np.count_nonzero(self.ids == own_id))
        others = k
        while True:
            possible = self.possible(query, others + own)
            possible = possible[self.ids[possible] != own_id]
            scores, ids = self.vectors[possible] @ query, self.ids[possible]
            # Only so many are sure to be the best; copies among them leave room for further ids.
            order = np.lexsort((ids, -scores))[:others]
            first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
            if len(first) == k or others + own >= len(self.ids):
                return [(int(scores[i]), int(ids[i])) for i in order[first]]
            others *= 2

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all vectors that can be among the ``k`` best."""
        count, dims = len(self.ids), np.flatnonzero(query)
        if count <= 4 * k or not len(dims):
            return np.arange(count)
        # An impact is what a posting adds beyond the least posting of its dimension, so none is negative.
        step = np.abs(query) * WIDTH
        impacts = {}
        for d in dims:
            levels = self.levels[d] if query[d] < 0 else self.levels[d][::-1]
            impacts[d] = np.abs(levels - levels[-1]) * step[d]
        highest = max(int(i[0]) for i in impacts.values())
        done = dict.fromkeys(dims, 0)
        score = np.zeros(count, np.int64)
        slack = int(step[dims].sum())
        for turn in range(1, ROUNDS + 1):
            least = highest * (ROUNDS - turn) // ROUNDS
            rest = 0
            for d in dims:
                impact, start = impacts[d], done[d]
                end = count if turn == ROUNDS else int(np.searchsorted(-impact, -least, side="right"))
                if end > start:
                    postings = self.postings[d] if query[d] < 0 else self.postings[d][::-1]
                    score[postings[start:end]] += impact[start:end]
                    done[d] = end
                if end < count:
                    rest += int(impact[end])
            # True scores lie within the slack of quantisation above or below, plus what is still to come.
            bar = np.partition(score, count - k)[count - k] - slack
            left = np.flatnonzero(score + (rest + slack) >= bar)
            if len(left) <= 4 * k:
                break
        return left


def search(rows: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of every query: query_id, rank, vec_id and score.

    The score is the whole-number inner product; ties go to the smaller id. Every
    block of queries meets every index block once and leaves ``k`` rows per query.
    A table without usable vectors gives no rows. Vectors that share an id count as
    one vector's copies: none is a result for a query of that id, another query meets
    the id once with its best score, and the least of them is the id's only query.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    queries = whole_vectors(rows.where(is_query), id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    index, blocks = _numbered(_packed(vectors, INDEX_ROWS), "impact-index")
    asked = stored(_packed(queries, QUERY_ROWS), "impact-queries").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("dims").alias("query_dims"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks - 1, 0)).cast("long"))).alias("block"),
    )

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                read = lambda data, dims: np.frombuffer(data, np.int64).reshape(-1, dims)
                dims = max(row.dims, row.query_dims)
                fill = lambda m, dims=dims: np.pad(m, ((0, 0), (0, dims - m.shape[1])))
                part = ImpactIndex(np.frombuffer(row.ids, np.int64), fill(read(row.vectors, row.dims)))
                found = [
                    (own, vec_id, score)
                    for own, query in zip(np.frombuffer(row.query_ids, np.int64), fill(read(row.query_vectors, row.query_dims)))
                    for score, vec_id in part.best(query, own, k)
                ]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = asked.join(index, "block").repartition("block", "query_ids").mapInPandas(answer, "query_id long, vec_id long, score long")
    # Copies of a vector may lie in several blocks.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
