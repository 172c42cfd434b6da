"""Link texts to earlier texts that use the same rare words.

Similarity is the weight of the words that two texts share over the weight of all their
words. Rare words weigh more. Two texts can only be similar enough if they share one of the
rarest words of both, so only texts that meet at such a word are compared, within the time
that matters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import word_tokens

HOUR = 3_600_000_000
PART = 100_000  # posts that one task compares with the headlines of a span
BLOCK = 512  # texts a side that are compared at once, few enough for the cache
ROUNDING = 1e-9


def weighted_words(texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each distinct ``text`` with its ``words``, rarest first; ``corpus`` has the distinct texts that set the weights."""
    spread = lambda df: df.select("text", F.explode(F.array_distinct(word_tokens("text"))).alias("word"))
    held = spread(corpus).groupBy("word").agg(F.count("*").alias("held"))
    minus = F.log((F.coalesce("held", F.lit(0)) + 1) / (corpus.count() + 1))
    rows = spread(texts.select("text").distinct()).join(held, "word", "left")
    return rows.groupBy("text").agg(F.sort_array(F.collect_list(F.struct(minus.alias("minus"), "word"))).alias("words"))


def link_to_earlier(posts: DataFrame, news: DataFrame, hours: int = 72, threshold: float = 0.4) -> DataFrame:
    """The most similar headline of the ``hours`` before each post; posts without one are left out.

    ``posts`` has post_id, title and created (microseconds); ``news`` has headline and sent
    (microseconds). Time is cut into spans of ``hours``, so a post looks into its own span and the
    one before. Of a headline sent often, the first and last time in a span are all that matters.
    A task compares the posts and headlines of one span; a span with many posts is split.
    """
    span = lambda c: F.floor(F.col(c) / (hours * HOUR))
    told = news.where(F.col("headline").isNotNull())
    sent = told.groupBy(F.col("headline").alias("text"), span("sent").alias("span")).agg(F.min("sent").alias("first"), F.max("sent").alias("last"))
    corpus = told.select(F.col("headline").alias("text")).distinct()
    coded = lambda texts: weighted_words(texts, corpus).select(
        "text", F.transform("words", lambda w: F.xxhash64(w["word"])).alias("words"), F.transform("words", lambda w: -w["minus"]).alias("weights")
    )
    asked = posts.select("post_id", "created", F.col("title").alias("text"), F.explode(F.array(span("created"), span("created") - 1)).alias("span"))
    parts = asked.groupBy("span").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    left = asked.join(parts, "span").join(coded(posts.select(F.col("title").alias("text"))), "text").select(
        "span", F.pmod(F.xxhash64("post_id"), "parts").cast("int").alias("part"), "post_id", "created", "words", "weights"
    )
    right = sent.join(parts, "span").join(coded(corpus), "text").select(
        "span", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "text", "first", "last", "words", "weights"
    )
    found = left.groupBy("span", "part").cogroup(right.groupBy("span", "part")).applyInArrow(
        _linker(hours * HOUR, threshold), "post_id string, headline string, similarity double"
    )
    # Rounded, so that equally similar headlines tie whatever the order in which weights were added.
    best = F.min_by(F.struct("headline", "similarity"), F.struct(-F.round("similarity", 9), "headline"))
    return found.groupBy("post_id").agg(best.alias("best")).select("post_id", "best.*")


class _Words:
    """The words of the texts of one side: text by text, rarest first."""

    def __init__(self, table: pa.Table, threshold: float):
        lists = table["words"].combine_chunks()
        self.n = lists.value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.n) - self.n
        self.row = np.repeat(np.arange(len(self.n)), self.n)
        self.word = lists.flatten().to_numpy()
        self.weight = table["weights"].combine_chunks().flatten().to_numpy()
        self.total = np.bincount(self.row, self.weight, len(self.n))
        before = np.cumsum(self.weight) - self.weight
        rest = self.total[self.row] - (before - before[self.start][self.row])
        # Only these can be the rarest word shared with a similar text; a little slack allows for rounding.
        self.rare = (self.total[self.row] > 0) & (rest >= self.total[self.row] * threshold - ROUNDING)

    def code(self, codes: np.ndarray, size: int) -> None:
        self.word = codes
        at = np.flatnonzero(self.rare)
        at = at[np.argsort(codes[at], kind="stable")]
        self.holders = np.split(self.row[at], np.searchsorted(codes[at], np.arange(1, size)))

    def at(self, rows: np.ndarray) -> np.ndarray:
        """Where the words of the texts of ``rows`` are."""
        n = self.n[rows]
        return np.arange(n.sum()) + np.repeat(self.start[rows] - (np.cumsum(n) - n), n)

    def matrix(self, rows: np.ndarray, column: np.ndarray, width: int, weighted: bool) -> np.ndarray:
        """A row for each text of ``rows``, a column for each word that has one."""
        at = self.at(rows)
        to, of = column[self.word[at]], np.repeat(np.arange(len(rows)), self.n[rows])
        cells = np.zeros((len(rows), width))
        cells[of[to >= 0], to[to >= 0]] = self.weight[at][to >= 0] if weighted else 1
        return cells


def _linker(reach: int, threshold: float) -> Callable:
    def link(posts: pa.Table, news: pa.Table) -> pa.Table:
        if not len(posts) or not len(news):
            return pa.table({"post_id": pa.array([], pa.string()), "headline": pa.array([], pa.string()), "similarity": pa.array([], pa.float64())})
        news = news.sort_by("text")  # of equally similar headlines, the first is taken
        p, h = _Words(posts, threshold), _Words(news, threshold)
        known, codes = np.unique(np.concatenate([p.word, h.word]), return_inverse=True)
        p.code(codes[: len(p.word)], len(known))
        h.code(codes[len(p.word) :], len(known))
        created, first, last = posts["created"].to_numpy(), news["first"].to_numpy(), news["last"].to_numpy()
        best, which = np.zeros(len(posts)), np.zeros(len(posts), np.int64)
        column = np.full(len(known), -1)
        for asking, all_told in zip(p.holders, h.holders):
            if not len(asking):
                continue
            for told in np.split(all_told, range(BLOCK, len(all_told), BLOCK)):
                if not len(told):
                    continue
                used = np.unique(h.word[h.at(told)])
                column[used] = np.arange(len(used))
                weights = h.matrix(told, column, len(used), True).T
                for rows in np.split(asking, range(BLOCK, len(asking), BLOCK)):
                    common = p.matrix(rows, column, len(used), False) @ weights
                    similar = common / (p.total[rows][:, None] + h.total[told] - common)
                    similar *= (first[told] <= created[rows][:, None]) & (last[told] >= created[rows][:, None] - reach)
                    top = similar.max(1)
                    at = told[(similar >= top[:, None] - ROUNDING).argmax(1)]
                    better = (top > best[rows] + ROUNDING) | ((top >= best[rows] - ROUNDING) & (at < which[rows]))
                    best[rows[better]], which[rows[better]] = top[better], at[better]
                column[used] = -1
        found = np.flatnonzero(best >= threshold)
        return pa.table({"post_id": posts["post_id"].take(found), "headline": news["text"].take(which[found]), "similarity": best[found]})

    return link
