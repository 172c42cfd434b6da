"""A headline classifier learned from the headlines that a word list settles.

Headlines with more words of one polarity than of the other get it as their label. A
logistic regression over hashed words learns from them, and then also labels headlines
without listed words, or with as many good as bad ones. It never sees the word list.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.sentiment import NEGATIVE, POSITIVE

#: One part in this many of the labelled headlines is held back for testing.
HELD_BACK = 5


def with_split(scored: DataFrame) -> DataFrame:
    """Add ``split`` (train, test or new) and the known ``label`` to headlines with word counts.

    Headlines that differ only in case fall into the same split.
    """
    fold = F.pmod(F.xxhash64(F.lower("headline")), F.lit(HELD_BACK))
    known = F.col("positives") != F.col("negatives")
    split = F.when(~known, "new").when(fold == 0, "test").otherwise("train")
    return scored.select("headline", split.alias("split"), F.when(known, (F.col("positives") > F.col("negatives")).cast("double")).alias("label"))


def fit(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the classifier on the rows of split ``train``.

    Words are runs of letters a-z in lower case. Training needs both labels.
    """
    stages = [
        RegexTokenizer(inputCol="headline", outputCol="words", pattern="[a-z]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        LogisticRegression(regParam=1e-3, maxIter=50, predictionCol="predicted"),
    ]
    return Pipeline(stages=stages).fit(labelled.where("split = 'train'"))


def predict(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """``headlines`` with their ``sentiment``."""
    sentiment = F.when(F.col("predicted") == 1, POSITIVE).otherwise(NEGATIVE)
    return model.transform(headlines).select(*headlines.columns, sentiment.alias("sentiment"))
