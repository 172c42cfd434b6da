"""A bigram language model kept as Elias-Fano tries that are spread over the cluster.

Words are ordered by a 63-bit hash, and the order is cut into shards. The trie of a
shard has two levels. The first holds its words with exact counts and quantised
back-off weights, and monotone pointers to the words that followed each of them.
The second holds these successors, numbered relative to their context so that the
whole level is one rising sequence, with quantised smoothed probabilities. A task
maps the trie of its shard from a file and answers a block's distinct n-grams by
successor search; no task and no broadcast ever holds the whole model.

A context that makes up a large share of all words is kept in parts, dealt by the
hash of the successor. Each part has a key of its own and so lies in a shard of its
own. A small table of the parts' totals turns their probabilities into the context's.

Smoothing is interpolated absolute discounting over add-half unigrams, which keep
a share for unseen words, so that the probabilities of each context sum to one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm import blocks
from tickstream.llm.elias_fano import EliasFano
from tickstream.llm.similarity import mixed
from tickstream.llm.tables import stored

DISCOUNT = 0.75
#: The hash that stands before the first word of a text.
START = 0
#: The word after the last one. Texts are in lower case, so none of their words equals it.
END = "<END>"
#: Log10 probabilities from LOWEST to 0 are quantised to codes 1 to 255; code 0 means absent.
LOWEST = -9.0
#: Bits that tell apart the successors of one word.
SUCCESSOR = np.uint64(32)
HALF = np.uint64(0xFFFFFFFF)
#: Tries for each shuffle partition, so that partitions come out even.
SHARDS_PER_PARTITION = 4

#: A part of a context holds about this share of all words. A sample of the texts tells which contexts need parts;
#: it decides where n-grams lie, not which are counted.
PART_SHARE, SAMPLE = 0.001, 0.02
#: Contexts in parts: word hashes, sorted, and numbers of parts.
Split = tuple[np.ndarray, np.ndarray]

NGRAMS = "block long, shard int, words binary, counts binary, degrees binary, successors binary, times binary"


def quantised(p: np.ndarray) -> np.ndarray:
    return (1 + np.rint((np.log10(np.maximum(p, 10.0**LOWEST)) - LOWEST) / -LOWEST * 254)).astype(np.uint8)


NO_PARTS: Split = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
#: The probability that each code stands for.
LEVELS = np.concatenate([[0.0], 10.0 ** (LOWEST - np.arange(255) / 254 * LOWEST)])


def part_keys(context: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The keys of parts of contexts."""
    return mixed(mixed(context + np.uint64(1)) + part.astype(np.uint64)) >> np.uint64(1)


class Ngrams:
    """The distinct words and word pairs of a block, in trie order.

    ``keys`` are the sorted word hashes, START among them; ``pairs`` are sorted
    numbers made of the context's rank and the successor's hash. The keys of parts are
    among the words too, without uses of their own.
    """

    def __init__(self, texts: pa.ChunkedArray, split: Split):
        codes, distinct, self.counts = blocks.words(pc.ascii_lower(texts), END)
        hashes = np.array([START, *(xxhash.xxh3_64_intdigest(w) >> 1 for w in distinct.to_pylist())], np.uint64)
        codes = codes.astype(np.int64) + 1
        before = np.concatenate([[0], codes[:-1]])
        starts = np.cumsum(self.counts) - self.counts
        before[starts[self.counts > 0]] = 0
        if len(split[0]):
            at = np.minimum(np.searchsorted(split[0], hashes), len(split[0]) - 1)
            parts = np.where(split[0][at] == hashes, split[1][at], 1).astype(np.uint64)[before]
            dealt = np.flatnonzero(parts > 1)
            keys, place = np.unique(part_keys(hashes[before[dealt]], hashes[codes[dealt]] % parts[dealt]), return_inverse=True)
            before[dealt] = len(hashes) + place
            hashes = np.concatenate([hashes, keys])
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.keys = hashes[order]
        self.word, self.context = rank[codes], rank[before]
        self.uses = np.bincount(self.word, minlength=len(order))
        self.all_pairs = self.context.astype(np.uint64) << SUCCESSOR | (hashes[codes] & HALF)

    def messages(self, block: int, shards: int, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        """One row for each shard with the n-grams that lie in it."""
        owner = (pairs >> SUCCESSOR).astype(np.int64)
        degrees = np.bincount(owner, minlength=len(self.keys))
        cuts = np.searchsorted(self.keys, np.arange(shards + 1, dtype=np.float64) * (2.0**63 / shards))
        cuts[-1] = len(self.keys)
        upto = np.concatenate([[0], np.cumsum(degrees)])
        rows = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
        cut = lambda a, kind, at: [a[at[s] : at[s + 1]].astype(kind).tobytes() for s in rows]
        ends = upto[cuts]
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([block] * len(rows), pa.int64()), "shard": pa.array(rows, pa.int32()),
                "words": pa.array(cut(self.keys, "u8", cuts), pa.binary()),
                "counts": pa.array(cut(self.uses, "u4", cuts), pa.binary()),
                "degrees": pa.array(cut(degrees, "u4", cuts), pa.binary()),
                "successors": pa.array(cut(pairs & HALF, "u4", ends), pa.binary()),
                "times": pa.array(cut(times, "u4", ends), pa.binary()),
            }
        )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the more frequent contexts of each block occur, and all contexts together as null."""
    for piece in blocks.pieces(batches):
        found = Ngrams(pa.chunked_array([piece.column("text")]), NO_PARTS)
        times = np.bincount(found.context, minlength=len(found.keys))
        often = np.flatnonzero(times > PART_SHARE / 2 * times.sum())
        keys = [*found.keys[often].astype(np.int64).tolist(), None]
        yield pa.RecordBatch.from_pydict({"context": pa.array(keys, pa.int64()), "times": pa.array([*times[often].tolist(), int(times.sum())], pa.int64())})


def _messages(shards: int, split: Split):
    """Pack texts into blocks and list each block's n-grams by shard, in one Python worker a task."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.pack(batches):
            for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs").to_pylist()):
                found = Ngrams(blocks.unpacked(docs).column("text"), split)
                pairs, times = np.unique(found.all_pairs, return_counts=True)
                yield found.messages(block, shards, pairs, times)

    return ask


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(amounts.astype(np.int64), first) if len(keys) else amounts.astype(np.int64)


def _build(table: pa.Table, parts: np.ndarray) -> pa.Table:
    """The trie of one shard from the n-grams that all blocks counted, and the totals of the ``parts`` in it."""
    every, degrees = _joined(table, "words", "u8"), _joined(table, "degrees", "u4")
    keys, counts = _summed(every, _joined(table, "counts", "u4"))
    rank = np.searchsorted(keys, every).astype(np.uint64)
    pairs, times = _summed(np.repeat(rank, degrees) << SUCCESSOR | _joined(table, "successors", "u4"), _joined(table, "times", "u4"))
    context = (pairs >> SUCCESSOR).astype(np.int64)
    followed = np.bincount(context, weights=times, minlength=len(keys))
    kinds = np.bincount(context, minlength=len(keys))
    backoff = np.where(kinds > 0, quantised(DISCOUNT * kinds / np.maximum(followed, 1)), 0).astype(np.uint8)
    trie = [
        *EliasFano.encode(keys).arrays(), counts.astype(np.uint64), backoff,
        *EliasFano.encode(np.concatenate([[0], np.cumsum(kinds)])).arrays(),
        *EliasFano.encode(pairs).arrays(), quantised((times - DISCOUNT) / followed[context]),
    ]
    sizes = np.array([len(trie), *(a.nbytes for a in trie)], np.uint64)
    padded = b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in [sizes, *trie])
    own = np.flatnonzero(np.isin(keys, parts))
    totals = np.stack([keys[own], followed[own].astype(np.uint64), kinds[own].astype(np.uint64)], axis=1)
    return pa.table(
        {
            "shard": table.column("shard").slice(0, 1), "n_tokens": [int(counts.sum())],
            "n_words": [int((counts > 0).sum())], "trie": pa.array([padded], pa.binary()),
            "parts": pa.array([totals.tobytes()], pa.binary()),
        }
    )


class Trie:
    """A shard's trie, mapped from a file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        count = int(raw[:8].view("u8")[0])
        sizes = raw[8 : 8 + 8 * count].view("u8").astype(np.int64)
        starts = 8 + 8 * count + np.concatenate([[0], np.cumsum(sizes + -sizes % 8)])
        part = [raw[a : a + n] for a, n in zip(starts, sizes)]
        wide = lambda i: part[i].view("u8")
        self.words = EliasFano.from_arrays(wide(0), wide(1), wide(2))
        self.counts, self.backoff = wide(3), part[4]
        self.pointers = EliasFano.from_arrays(wide(5), wide(6), wide(7))
        self.successors, self.probability = EliasFano.from_arrays(wide(8), wide(9), wide(10)), part[11]

    def find(self, keys: np.ndarray, degrees: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts and back-off codes of words, and probability codes of their given successors."""
        at = self.words.successor(keys)
        known = self.words.holds(at, keys)
        at = np.where(known, at, 0)
        # A word that nothing follows has no children to search.
        parents = known & (self.pointers.access(at + 1) > self.pointers.access(at))
        codes = np.zeros(len(successors), np.uint8)
        asked = np.flatnonzero(np.repeat(parents, degrees))
        if len(asked):
            pair = np.repeat(at.astype(np.uint64), degrees)[asked] << SUCCESSOR | successors[asked]
            child = self.successors.successor(pair)
            held = self.successors.holds(child, pair)
            codes[asked[held]] = self.probability[child[held]]
        return np.where(known, self.counts[at], 0), np.where(known, self.backoff[at], 0).astype(np.uint8), codes


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Answer every block's n-grams from the trie of one shard."""
    out: dict[str, list] = {"counts": [], "backoff": [], "codes": []}
    with tempfile.NamedTemporaryFile() as file:
        trie = None
        if model.num_rows:
            file.write(model.column("trie")[0].as_buffer())
            file.flush()
            trie = Trie(file.name)
        for row in range(asked.num_rows):
            read = lambda name, kind, row=row: np.frombuffer(asked.column(name)[row].as_buffer(), kind)
            keys, degrees, successors = read("words", "u8"), read("degrees", "u4"), read("successors", "u4")
            if trie is None:
                found = np.zeros(len(keys), "u8"), np.zeros(len(keys), "u1"), np.zeros(len(successors), "u1")
            else:
                found = trie.find(keys, degrees, successors.astype(np.uint64))
            for name, values in zip(out, found):
                out[name].append(values.astype("u8" if name == "counts" else "u1").tobytes())
    columns = {name: pa.array(values, pa.binary()) for name, values in out.items()}
    return pa.table({"block": asked.column("block"), "shard": asked.column("shard"), **columns})


def all_parts(split: Split) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all parts, and the place of the context that each belongs to."""
    owner = np.repeat(np.arange(len(split[0])), split[1].astype(np.int64))
    first = np.cumsum(split[1]) - split[1]
    return part_keys(split[0][owner], np.arange(len(owner), dtype=np.uint64) - first.astype(np.uint64)[owner]), owner


def _weights(split: Split, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of parts, sorted, with their share of the context and the context's back-off weight."""
    keys, owner = all_parts(split)
    known = {int(k): (int(f), int(n)) for k, f, n in totals}
    followed, kinds = np.array([known.get(int(k), (0, 0)) for k in keys], float).reshape(-1, 2).T
    whole, different = (np.bincount(owner, weights=w, minlength=len(split[0])) for w in (followed, kinds))
    order = np.argsort(keys)
    backoff = LEVELS[quantised(DISCOUNT * different / np.maximum(whole, 1))]
    return keys[order], (followed / np.maximum(whole, 1)[owner])[order], backoff[owner][order]


def _score(n_tokens: int, n_words: int, split: Split, weights: tuple[np.ndarray, np.ndarray, np.ndarray]):
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("shard")
        counts, backoff, codes = (_joined(right, n, k) for n, k in (("counts", "u8"), ("backoff", "u1"), ("codes", "u1")))
        out = []
        for docs in left.column("docs").to_pylist():
            table = blocks.unpacked(docs)
            found = Ngrams(table.column("text"), split)
            pairs, pair = np.unique(found.all_pairs, return_inverse=True)
            if len(pairs) != len(codes) or len(found.keys) != len(counts):
                raise RuntimeError("the documents changed while they were scored")
            used = counts[found.word]
            base = (used + 0.5) / (n_tokens + 0.5 * (n_words + 1))
            rest, share = np.where(backoff == 0, 1.0, LEVELS[backoff]), np.ones(len(found.keys))
            _, here, there = np.intersect1d(found.keys, weights[0], assume_unique=True, return_indices=True)
            share[here], rest[here] = weights[1][there], weights[2][there]
            p = np.minimum(LEVELS[codes][pair] * share[found.context] + rest[found.context] * base, 1.0)
            owner = np.repeat(np.arange(len(found.counts)), found.counts)
            total = lambda w, owner=owner, n=len(found.counts): np.bincount(owner, weights=w, minlength=n)
            out.append(pa.table({
                "id": table.column(0), "n_tokens": pa.array(found.counts, pa.int64()),
                "n_known": pa.array(total(used > 0).astype(np.int64)),
                "base_score": total(np.log10(base)), "score": total(np.log10(p)),
            }))
        return pa.concat_tables(out)

    return score


def _split(texts: DataFrame, part_share: float) -> Split:
    """The contexts that need parts. There are at most a few for each part's share of all words."""
    times = {r.context: r.times for r in texts.mapInArrow(_contexts, "context long, times long").groupBy("context").agg(F.sum("times").alias("times")).collect()}
    whole = times.pop(None, 0)
    often = sorted((c, -int(-n // (part_share * whole))) for c, n in times.items() if n > part_share * whole)
    return np.array([c for c, _ in often], np.uint64), np.array([n for _, n in often], np.uint64)


def train(docs: DataFrame, text_col: str = "text", part_share: float = PART_SHARE, sample: float = SAMPLE) -> DataFrame:
    """Count all n-grams of ``docs`` and store the model, one trie a row.

    Columns: shard, n_tokens, n_words, trie and what tells parts of contexts. Tokens are runs of characters other
    than ASCII white space, A-Z in lower case, and one end for each text; null is an
    empty text. A model without texts has no rows.
    """
    shards = SHARDS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_col).alias("text"))
    split = _split(texts.sample(sample, seed=0) if sample < 1 else texts, part_share)
    parts = all_parts(split)[0]
    ngrams = texts.mapInArrow(_messages(shards, split), NGRAMS)
    build = lambda table: _build(table, parts)
    tries = ngrams.groupBy("shard").applyInArrow(build, "shard int, n_tokens long, n_words long, trie binary, parts binary")
    return stored(tries.withColumn("shards", F.lit(shards)).withColumn("split", F.lit(np.stack(split).tobytes())), "language-model")


def score(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text.

    Columns: the id, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (add-half unigrams alone) and score (the model).
    """
    sums = model.agg(F.sum("n_tokens"), F.sum("n_words"), F.max("shards"), F.max("split"), F.collect_list("parts")).first()
    n_tokens, n_words, shards = (x or 0 for x in sums[:3])
    split = tuple(np.frombuffer(sums[3] or b"", np.uint64).reshape(2, -1))
    weights = _weights(split, np.frombuffer(b"".join(sums[4]), np.uint64).reshape(-1, 3))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packs = blocks.packed(texts)
    asked = texts.mapInArrow(_messages(shards or 1, split), NGRAMS).drop("counts", "times")
    answers = asked.groupBy("shard").cogroup(model.select("shard", "trie").groupBy("shard")).applyInArrow(
        _answer, "block long, shard int, counts binary, backoff binary, codes binary"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    scored = packs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(n_tokens, n_words, split, weights), f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(n_tokens).cast("long"))
