"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random vector and describes a word by the
sum of the vectors of its neighbours. A text is the mean of its words. A network of two layers,
written in numpy, turns this mean into a probability, and a temperature fitted on
texts kept out of the training makes the probabilities honest. The classifier is
fitted on a bounded sample of labelled texts, then scores whole texts where they are
read, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickstream.llm import blocks
from tickstream.llm.tables import with_plain_names

#: At most about this many labelled texts train the classifier.
SAMPLE = 10_000
#: Words with a vector of their own, the commonest of the sample; all others share one.
WORDS = 20_000
DIMENSIONS, NONZERO, HIDDEN = 64, 4, 32
#: A text is pooled with this many words of the usual text, so that a few odd words decide little.
PRIOR_WORDS = 10


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Words in lower case, with runs of signs as words of their own."""
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\p{L}\p{N}\s]+)", r" \1 ")
    return blocks.words(pc.ascii_lower(apart))


def numbered(split: tuple[np.ndarray, pa.StringArray, np.ndarray], words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of every position and the positions per text.

    Words without a vector share the number after the last word. A word that
    repeats the one before it has the next number, whatever the word: repetition
    is a sign of quality in itself.
    """
    codes, distinct, counts = split
    known = pc.fill_null(pc.index_in(distinct, value_set=words), len(words)).to_numpy()
    out = known[codes]
    text = np.repeat(np.arange(len(counts)), counts)
    out[1:][(codes[1:] == codes[:-1]) & (text[1:] == text[:-1])] = len(words) + 1
    return out, counts


@dataclass
class Classifier:
    """Word vectors, the mean text, the layers of the network and the temperature of its output."""

    words: pa.StringArray
    vectors: np.ndarray
    usual: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, texts: pa.ChunkedArray) -> np.ndarray:
        """The mean word vector of each text, drawn towards the usual text if it has few words."""
        uses, counts = numbered(tokens(texts), self.words)
        out = np.zeros((len(counts), self.vectors.shape[1]), np.float32)
        ends = np.cumsum(counts)
        for at in np.flatnonzero(counts):
            out[at] = self.vectors[uses[ends[at] - counts[at] : ends[at]]].sum(axis=0)
        return (out + PRIOR_WORDS * self.usual) / (counts[:, None] + PRIOR_WORDS)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(pooled @ w1 + b1, 0) @ w2 + b2

    def probability(self, texts: pa.ChunkedArray) -> np.ndarray:
        z = self.logits(self.pooled(texts)).astype(np.float64) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def word_vectors(texts: list[pa.ChunkedArray]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The commonest words, all vectors (two more than words) and their mean over all positions.

    A word's vector is its own random vector plus those of the words beside it.
    """
    split, uses = [tokens(t) for t in texts], Counter()
    for codes, distinct, _ in split:
        uses.update(dict(zip(distinct.to_pylist(), np.bincount(codes, minlength=len(distinct)).tolist())))
    words = pa.array(sorted(uses, key=lambda w: (-uses[w], w))[:WORDS], pa.string())
    count = len(words) + 2
    draw = np.random.default_rng(0)
    place = draw.random((count, DIMENSIONS)).argsort(axis=1)[:, :NONZERO]
    sign = draw.choice([-1.0, 1.0], (count, NONZERO))
    sums, used = np.zeros(count * DIMENSIONS), np.zeros(count)

    def add(word: np.ndarray, beside: np.ndarray) -> None:
        for i in range(NONZERO):
            sums[:] += np.bincount(word * DIMENSIONS + place[beside, i], sign[beside, i], len(sums))

    add(np.arange(count), np.arange(count))
    for part in split:
        at, counts = numbered(part, words)
        text = np.repeat(np.arange(len(counts)), counts)
        together = text[1:] == text[:-1]
        add(at[:-1][together], at[1:][together])
        add(at[1:][together], at[:-1][together])
        used += np.bincount(at, minlength=count)
    vectors = sums.reshape(count, DIMENSIONS)
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)).astype(np.float32)
    return words, vectors, (used @ vectors / max(1, used.sum())).astype(np.float32)


def fit(texts: list[pa.ChunkedArray], labels: np.ndarray, epochs: int = 60, seed: int = 0) -> Classifier:
    """Fit word vectors, network and temperature on labelled texts (1: good)."""
    draw = np.random.default_rng(seed)
    words, vectors, usual = word_vectors(texts)
    scale = np.sqrt(2 / DIMENSIONS)
    layers = [
        draw.normal(0, scale, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)
    ]
    model = Classifier(words, vectors, usual, layers)
    if not len(labels):
        return model
    x, y = np.concatenate([model.pooled(t) for t in texts]), labels.astype(np.float64)
    spread = x.std(axis=0).clip(1e-6)
    mean, x = x.mean(axis=0), (x - x.mean(axis=0)) / spread
    order = draw.permutation(len(y))
    kept, train = order[: len(y) // 5], order[len(y) // 5 :]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(train), max(1, len(train) // 128)):
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[batch] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2).clip(-500, 500))) - y[batch]) / max(1, len(batch))
            back = np.outer(error, w2) * (hidden > 0)
            step += 1
            for i, g in enumerate([x[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]):
                g = g + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        z, want = model.logits(x[kept]), y[kept]
        loss = lambda t: np.logaddexp(0, -(2 * want - 1) * z / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 16, 100), key=loss))
    # The scaling of the inputs becomes part of the first layer.
    layers[1] = layers[1] - (mean / spread) @ layers[0]
    layers[0] = layers[0] / spread[:, None]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Classifier:
    """Fit a classifier on labelled documents; ``labels`` has the id and ``label`` (1: good, 0: not).

    Beyond ``sample`` labelled texts, a share of them chosen by a hash of the id is
    used. They reach the driver as compressed blocks. Rows without a label are left out.
    """
    usable = labels.where(F.col("label").isNotNull()).select(id_col, F.col("label").cast("int"))
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("label", F.col(text_col).alias("text"))
    tables = [blocks.unpacked(r.docs) for r in blocks.packed(rows).sort("block").collect()]
    y = np.concatenate([np.zeros(0), *(t.column("label").to_numpy() for t in tables)])
    return fit([t.column("text") for t in tables], y)


def score(docs: DataFrame, model: Classifier, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is good; null counts as empty.

    An input column named ``name`` is replaced.
    """
    docs = docs.drop(name)
    out, plain = docs.columns, with_plain_names(docs)
    schema = StructType([*plain.schema, StructField("p", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                p = model.probability(pa.chunked_array([part.column(out.index(text_col))]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p)], schema.names)

    return plain.mapInArrow(run, schema).toDF(*out, name)
