"""Weights, scores and ranks of the resampling against their plain definition."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tickstream.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [crc32(word.encode()) % resampling.BUCKETS for word in words]


def plain(docs, target, percent, min_words):
    corpus = Counter(b for _, text in docs for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    s, t, n = corpus.total(), wanted.total(), resampling.BUCKETS
    out = []
    for i, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + n) / ((corpus[b] + 1) * (t + n)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = eligible[: len(eligible) * percent // 100]
    return Counter([*((*r, i) for i, r in enumerate(drawn, 1)), *((*r, None) for r in eligible[len(drawn):]), *((*r, None) for r in out if r[1] < min_words)])


@pytest.mark.parametrize("percent", [0, 10, 50, 100])
def test_documents_equal_the_plain_definition(spark, percent):
    """Made-up rows with repeated rows, null and empty values, a long text and clashing column names."""
    docs = [(i, f"Price {i % 7} of the Straße-{i % 5} " * (i % 9)) for i in range(200)]
    docs += [docs[8]] * 40 + [(None, "a price of nothing at all"), (300, None), (301, ""), (302, "long text " * 50_000)]
    target = ["the price", None, "Straße 5"]
    table = spark.createDataFrame([(*row, 1.5, 0) for row in docs], "doc_id long, text string, score double, `rank` int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(table, wanted, percent=percent, min_words=5).collect()
    assert Counter(map(tuple, got)) == plain(docs, target, percent, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    rows = resampling.resample(docs, docs.limit(0), percent=100, min_words=1).collect()
    assert {(r.doc_id, r["rank"]) for r in rows} == {(1, 1), (2, None)}


def test_splitters_part_equal_keys():
    """Rows equal in score and id still fall into several segments, by their place in the run."""
    columns = [np.zeros(100, int), np.full(100, 7), np.zeros(100, int), np.arange(100)]
    splitters = [np.array(c) for c in ([0, 0], [7, 7], [0, 0], [30, 60])]
    assert np.bincount(resampling._segments(splitters, columns)).tolist() == [30, 30, 40]
