"""Headline sentiment scorers.

Each scorer is made from a table and is a function ``(df, text_col) -> df`` that adds
``sentiment`` with native expressions:

* the word-list scorer lower-cases the text, splits it into maximal runs of letters
  a-z, counts tokens of each polarity (every occurrence counts) and labels
  ``POSITIVE`` when positives >= negatives, else ``NEGATIVE``; it adds both counts;
* the model scorer applies a small pretrained attention classifier and adds the
  ``probability`` of a positive text.

Blank text (NULL, empty or all white space) gets NULL in all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.text import is_blank, letter_tokens

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"


def label(positives: Column, negatives: Column) -> Column:
    """Ties and texts without any lexicon word are positive."""
    return F.when(positives >= negatives, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> Lexicon:
        """Read a word list. It is a vocabulary, which does not grow with the data."""
        rows = lexicon.select("term", "polarity").collect()
        pos = sorted({r.term for r in rows if r.polarity == "positive" and r.term is not None})
        neg = sorted({r.term for r in rows if r.polarity == "negative" and r.term is not None})
        return cls(tuple(pos), tuple(neg))

    def counts(self, text: Column) -> tuple[Column, Column]:
        tokens = letter_tokens(text)
        # Spark looks literals up in a hash set, whatever their number.
        positives = F.size(F.filter(tokens, lambda t: t.isin(*self.positive)))
        negatives = F.size(F.filter(tokens, lambda t: t.isin(*self.negative)))
        return positives, negatives


def lexicon_scorer(lexicon: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Resolve a lexicon once into a scorer ``(df, text_col) -> df`` that runs inside the plan."""
    inline = Lexicon.from_table(lexicon)

    def score(df: DataFrame, text_col: str) -> DataFrame:
        text = F.col(text_col)
        blank = is_blank(text)
        positives, negatives = inline.counts(text)
        return (
            df.withColumn("positives", F.when(~blank, positives.cast("int")))
            .withColumn("negatives", F.when(~blank, negatives.cast("int")))
            .withColumn("sentiment", F.when(~blank, label(F.col("positives"), F.col("negatives"))))
        )

    return score


def score_with_lexicon(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``positives``, ``negatives`` and ``sentiment`` for ``text_col`` of every row."""
    return lexicon_scorer(lexicon)(df, text_col)


def _dot(left: list[float], right: list[float]) -> float:
    return sum(x * y for x, y in zip(left, right))


def model_scorer(model: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Resolve a pretrained attention classifier once into a scorer that runs inside the plan.

    ``model`` has a ``vector`` per ``token``. A text is ``[CLS]`` and its words, words
    without a row counting as ``[UNK]``. Their vectors are averaged with softmax
    weights, the products with ``[QUERY]``, and the product of the average with
    ``[OUTPUT]`` is the logit of a positive text. Each word's share of both sums is
    fixed, so the plan only adds up two numbers per word.
    """
    # A vocabulary, which does not grow with the data.
    vectors = {r.token: r.vector for r in model.select("token", "vector").collect()}
    query, output = vectors.pop("[QUERY]"), vectors.pop("[OUTPUT]")
    shares = {}
    for token, vector in vectors.items():
        weight = math.exp(_dot(query, vector))
        shares[token] = F.struct(F.lit(weight).alias("weight"), F.lit(weight * _dot(output, vector)).alias("logit"))
    start, unknown = shares.pop("[CLS]"), shares.pop("[UNK]")

    def score(df: DataFrame, text_col: str) -> DataFrame:
        known = F.create_map(*[c for token, share in shares.items() for c in (F.lit(token), share)]) if shares else None
        share = (lambda t: F.coalesce(F.try_element_at(known, t), unknown)) if shares else (lambda t: unknown)

        def add(total: Column, token: Column) -> Column:
            more = share(token)
            return F.struct((total.weight + more.weight).alias("weight"), (total.logit + more.logit).alias("logit"))

        logit = F.aggregate(letter_tokens(F.col(text_col)), start, add, lambda total: total.logit / total.weight)
        return (
            df.withColumn("probability", F.when(~is_blank(text_col), 1 / (1 + F.exp(-logit))))
            .withColumn("sentiment", F.when(F.col("probability") >= 0.5, POSITIVE).when(F.col("probability") < 0.5, NEGATIVE))
        )

    return score
