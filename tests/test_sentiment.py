"""Word-list scorer: counting, ties, blanks, and word lists of any size. Classifier: numpy gives the same."""

import re

import numpy as np
import pytest

from oracle import data_dir
from tickstream.functions import sentiment as S
from tickstream.plans import headlines
from tickstream.streaming import feeds

# A made-up word list for the tests.
LEXICON = [("gain", "positive"), ("best", "positive"), ("loss", "negative"), ("fraud", "negative")]
TEXTS = ["Best gain, best!", "Loss loss gain", "nothing here", "GAIN vs LOSS", "  ", None, "", "fraud fraud best"]
EXPECTED = [(3, 0, "POSITIVE"), (1, 2, "NEGATIVE"), (0, 0, "POSITIVE"), (1, 1, "POSITIVE"),
            (None, None, None), (None, None, None), (None, None, None), (1, 2, "NEGATIVE")]


def scored(spark, more=()):
    lex = spark.createDataFrame([*LEXICON, *more], "term string, polarity string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, headline string")
    out = S.score_with_lexicon(df, "headline", lex).orderBy("id").collect()
    return [(r.positives, r.negatives, r.sentiment) for r in out]


def test_small_word_list(spark):
    assert scored(spark) == EXPECTED


def test_large_word_list_scores_alike(spark):
    """Thousands of other terms and a repeated one change nothing."""
    more = [(f"{a}{b}{c}x", "negative") for a in "abcdefghijklmno" for b in "abcdefghijklmno" for c in "abcdefghij"]
    assert scored(spark, [*more, ("gain", "positive")]) == EXPECTED


def test_model_scorer_matches_numpy(spark):
    rng = np.random.default_rng(3)
    tokens = ["[CLS]", "[UNK]", "[QUERY]", "[OUTPUT]", "gain", "loss", "best", "fraud"]
    model = {t: rng.normal(size=8) for t in tokens}
    table = spark.createDataFrame([(t, v.tolist()) for t, v in model.items()], "token string, vector array<double>")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, headline string")
    for row in S.model_scorer(table)(df, "headline").collect():
        if not (row.headline or "").strip():
            assert row.probability is None and row.sentiment is None
            continue
        words = re.findall("[a-z]+", row.headline.lower())
        vectors = np.array([model["[CLS]"], *(model.get(w, model["[UNK]"]) for w in words)])
        weights = np.exp(vectors @ model["[QUERY]"])
        want = 1 / (1 + np.exp(-(weights / weights.sum()) @ vectors @ model["[OUTPUT]"]))
        assert row.probability == pytest.approx(want)
        assert row.sentiment == ("POSITIVE" if want >= 0.5 else "NEGATIVE")


def test_classifier_mostly_agrees_with_word_list(spark):
    """Both label the same headlines, each once; the stream gives the classifier's labels."""
    tables = data_dir("sf0.01")
    rows = headlines.sentiment_model_vs_lexicon(spark, tables).collect()
    total = sum(r.headlines for r in rows)
    assert sum(r.headlines for r in rows if r.model == r.lexicon) > 0.6 * total
    labels = {r.headline: r.sentiment for r in headlines.classify_sentiment(spark, tables).collect()}
    streamed = feeds.stream_sentiment(spark, tables).collect()
    assert len(streamed) == total
    assert all(labels[r.headline] == r.sentiment for r in streamed)
