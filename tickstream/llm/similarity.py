"""Join texts whose sets of word n-grams are alike, by chosen paths.

Each text is the set of its runs of five words; texts with equal sets are one class.
A class is reduced to min-hashed tokens, one per slot. In a run, the classes are split
step by step: a hash of the path so far samples a slot, and the class goes on with the
token it holds there. Two classes stay together at each step with a probability equal to
their similarity. Classes that meet at a path's end are candidates. Runs with new hashes
repeat this until two classes at the threshold have met with the target probability.

The classes at one path end are compared by brute force on the whole sets. Those that
meet at an overfull end follow longer paths, until their ends are small too. Only where
classes are so alike that longer paths would cost more than they part, an overfull end
is compared part against part. Two classes that share several ends are compared at all of
them but counted at the first. Only links per class and one edge per linked class leave
a task, never all pairs, and classes are joined by these verified links alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm import blocks
from tickstream.llm.membership import member_test
from tickstream.llm.tables import column, stored
from tickstream.operators.graph import components
from tickstream.session import run_folder

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.99
#: Min-hashed tokens of a class.
SLOTS = 64
#: Paths are as deep as it takes to leave about this many unrelated classes at one end.
SMALL = 1_000
#: Each step parts unrelated classes, of a similarity up to 0.2, at least this many times.
PARTING = 5
#: Classes compared at a time in one task.
PART = 1_000
#: Classes of an overfull end that tell how alike all of them are.
SAMPLE = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The sets of word runs of up to 2**14 texts: owner and 50-bit hash, sorted, without repeats.

    A text of fewer than five words has one run, all its words. An empty text has none.
    """
    codes, distinct, counts = blocks.words(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[codes] if len(codes) else np.zeros(0, np.uint64)
    ends = np.cumsum(counts)
    at = np.arange(len(codes))
    left = np.repeat(ends, counts) - at
    whole = np.repeat(np.minimum(counts, WORDS), counts)
    starts = np.flatnonzero(left >= whole)
    run = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        inside = i < whole[starts]
        run = np.where(inside, mixed(run + hashes[np.where(inside, starts + i, 0)] + np.uint64(i + 1)), run)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[starts]
    keys = np.unique(owner << np.uint64(50) | run >> np.uint64(14))
    return (keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set as one hash, and its min-hashed tokens."""
    for piece in blocks.pieces(batches, blocks.PIECE_BYTES):
        owner, runs = shingles(pa.chunked_array([piece.column("text")]))
        signs = np.zeros(piece.num_rows, np.uint64)
        np.add.at(signs, owner, mixed(runs + np.uint64(1)))
        # Runs are sorted, so the first of each slot is its least.
        slot = owner * SLOTS + (runs >> np.uint64(44)).astype(np.int64)
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        ends = np.searchsorted(owner[first], np.arange(piece.num_rows + 1)).astype(np.int32)
        tokens = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(ends * 8), pa.py_buffer(runs[first].tobytes())])
        yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(signs.view(np.int64)), tokens], ["id", "sign", "tokens"])


def runs_needed(depth: int, missed: float = 1 - RECALL) -> int:
    """Runs after which two classes at the threshold have not met with at most the probability ``missed``.

    The share of slots that hold the same token varies around the similarity, so the
    probability is averaged over it.
    """
    same = np.arange(SLOTS + 1)
    chance = np.array([math.comb(SLOTS, m) for m in same], float) * SIMILARITY**same * (1 - SIMILARITY) ** (SLOTS - same)
    apart = 1 - (same / SLOTS) ** depth
    few, many = 0, 1
    while chance @ apart**many > missed:
        few, many = many, 2 * many
        if many > 1 << 40:
            break
    while many - few > 1:
        half = (few + many) // 2
        few, many = (half, many) if chance @ apart**half > missed else (few, half)
    return many


def deeper(size: int, share: float, depth: int, missed: float, small: int = SMALL, part: int = PART) -> int:
    """Further steps that make an overfull end small, or 0 if it is cheaper to compare it as it is.

    ``share`` is the mean similarity of its classes. A longer path costs a copy of
    each set in every run, a comparison part against part one for every part.
    """
    steps = max(1, math.ceil(math.log(size / small) / -math.log(min(max(share, 1 / SLOTS), 0.999))))
    return steps if runs_needed(depth + steps, missed) < size / part else 0


def _paths(depth: int, runs: int):
    """The path end of each class in every run."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            held = whole.filter(pc.greater(pc.binary_length(whole.column("tokens")), 0))
            for start in range(0, held.num_rows, 2000):
                batch = held.slice(start, 2000)
                tokens = [np.frombuffer(t, np.uint64) for t in batch.column("tokens").to_pylist()]
                real = np.arange(SLOTS) < np.array([len(t) for t in tokens])[:, None]
                table = np.zeros(real.shape, np.uint64)
                table[real] = np.concatenate(tokens)
                slots = mixed((table >> np.uint64(44)) + np.uint64(1))
                for run in range(runs):
                    path = np.full(len(tokens), (depth << 32) + run + 1, np.uint64)
                    for _ in range(depth):
                        order = np.where(real, mixed(path[:, None] + slots), np.iinfo(np.uint64).max)
                        token = np.take_along_axis(table, order.argmin(axis=1)[:, None], axis=1)[:, 0]
                        path = mixed(mixed(path) + token)
                    yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column("id")], ["path", "id"])

    return follow


def _sets(compared: Callable[[np.ndarray], np.ndarray]):
    """The sets of the texts that are to be compared, as sorted hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = (batch.filter(pa.array(compared(batch.column("hash").to_numpy()))) for batch in batches)
        for piece in blocks.pieces(asked, blocks.PIECE_BYTES):
            owner, runs = shingles(pa.chunked_array([piece.column("text")]))
            ends = (np.searchsorted(owner, np.arange(piece.num_rows + 1)) * 8).astype(np.int32)
            sets = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(runs.tobytes())])
            yield pa.RecordBatch.from_arrays([piece.column("id"), sets], ["id", "runs"])

    return find


def _share(table: pa.Table) -> pa.Table:
    """The mean similarity of some classes of one path end, by their tokens."""
    tokens = np.sort(np.concatenate([np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]))
    times = np.unique(tokens, return_counts=True)[1].astype(float)
    slots = np.unique(tokens >> np.uint64(44), return_counts=True)[1].astype(float)
    share = float((times * (times - 1)).sum() / max((slots * (slots - 1)).sum(), 1))
    return pa.table({"path": table.column("path").slice(0, 1), "size": table.column("size").slice(0, 1), "share": [share]})


def links(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Whether each set is similar enough to each of the others, as a matrix."""
    lengths = np.array([len(s) for s in [*sets, *others]])
    runs, place = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(runs), 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        held = np.zeros((len(lengths), 4096), np.float32)
        held[owner[low:high], place[low:high] - start] = 1
        common += held[: len(sets)] @ held[len(sets) :].T
    union = lengths[: len(sets), None] + lengths[None, len(sets) :] - common
    return common >= SIMILARITY * union - 1e-3


def _least(alike: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that links lead to from each class of both sides."""
    far = np.iinfo(np.int64).max
    while True:
        nearer = np.minimum(left, np.where(alike, right, far).min(axis=1))
        others = np.minimum(right, np.where(alike, nearer[:, None], far).min(axis=0))
        if (nearer == left).all() and (others == right).all():
            return left, right
        left, right = nearer, others


def _compare(table: pa.Table) -> pa.Table:
    """Count the links of the classes at one path end, and name the least class that each is led to.

    Pairs that share an earlier end are left to it.
    """
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("runs").to_pylist()]
    part, first, second = (table.column(c).to_numpy() for c in ("part", "first", "second"))
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    out_ids, out_links, out_least = [], [], []
    if len(left) and len(right):
        alike = links([sets[i] for i in left], [sets[i] for i in right]) & (ids[left][:, None] != ids[right])
        path, ends = table.column("path")[0].as_py(), table.column("ends").to_pylist()
        earlier: dict[int, tuple[list[int], list[int]]] = {}
        for side, members in enumerate((left, right)):
            for place, i in enumerate(members):
                for end in ends[i]:
                    if end["path"] < path:
                        earlier.setdefault(end["path"], ([], []))[side].append(place)
        for rows, columns in earlier.values():
            alike[np.ix_(rows, columns)] = False
        least = _least(alike, ids[left], ids[right])
        sides = [(left, alike, least[0])] + ([(right, alike.T, least[1])] if first[0] != second[0] else [])
        for own, found, led in sides:
            some = found.any(axis=1)
            out_ids.append(ids[own][some])
            out_links.append(found.sum(axis=1)[some])
            out_least.append(led[some])
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return pa.table({"src": join(out_ids), "links": join(out_links).astype(np.int64), "dst": join(out_least)})


def _meetings(classes: DataFrame, small: int = SMALL, part: int = PART) -> DataFrame:
    """The path ends where classes meet and are to be compared: id, path and parts."""
    depth, missed = max(2, math.ceil(math.log(max(1, classes.count()) / small, PARTING))), (1 - RECALL) / 2
    walking, settled = classes.select("id", "tokens"), []
    while True:
        ends = stored(walking.mapInArrow(_paths(depth, runs_needed(depth, missed)), "path long, id long"), "similar-paths")
        sizes = ends.groupBy("path").agg(F.count("*").alias("size"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("members"))
        # Ends with the same members are one.
        met = stored(sizes.where("size > 1").groupBy("least", "members", "size").agg(F.min("path").alias("path")), "similar-ends")
        full = met.where(F.col("size") > small)
        some = ends.join(full, "path").where(F.expr(f"pmod(xxhash64(id, path), greatest(1, size div {SAMPLE})) = 0"))
        shares = some.join(walking, "id").select("path", "size", "tokens").groupBy("path").applyInArrow(_share, "path long, size long, share double")
        further = F.udf(lambda size, share, depth=depth, missed=missed: deeper(size, share, depth, missed / 2, small, part), "int")
        split = stored(shares.withColumn("steps", further("size", "share")).where("steps > 0"), "similar-overfull")
        here = met.join(split, "path", "left_anti").withColumn("parts", F.ceil(F.col("size") / part).cast("int"))
        settled.append(ends.join(here.select("path", "parts"), "path").select("id", "path", "parts"))
        steps = split.agg(F.max("steps")).first()[0]
        if steps is None:
            return reduce(DataFrame.unionByName, settled)
        # All that meet at an overfull end go on together, so the chance to miss a pair is that of the passes added up.
        walking = stored(walking.join(ends.join(split, "path").select("id").distinct(), "id"), "similar-crowded")
        depth, missed = depth + steps, missed / 2


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``copy_of``, ``class_id`` and ``links``.

    ``copy_of`` is the smallest id with the same set of word runs, ``class_id`` the
    smallest id that similar texts lead to, and ``links`` the number of other sets
    with a Jaccard similarity of at least 0.8. Empty and null texts are copies of each
    other. Ids are integers; rows without an id are left out.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(_classes, "id long, sign long, tokens binary"), "similar-sets")
    classes = stored(signed.groupBy("sign").agg(F.min("id").alias("id"), F.first("tokens").alias("tokens")), "similar-classes")
    meetings = _meetings(classes)

    # Few texts are compared, so the others are left out before the sets are shuffled.
    member = stored(meetings.groupBy("id").agg(F.collect_list(F.struct("path", "parts")).alias("ends")), "similar-members")
    hashed = rows.select("id", F.xxhash64("id").alias("hash"), "text")
    sets = hashed.mapInArrow(_sets(member_test(member, "id")), "id long, runs binary").join(member, "id")
    # Each part of an end meets itself and every other part once.
    at_ends = sets.dropDuplicates(["id"]).withColumn("end", F.explode("ends")).select("id", "ends", "runs", "end.path", "end.parts")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meets = at_ends.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    compared = meets.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    found = stored(compared.groupBy("path", "first", "second").applyInArrow(_compare, "src long, links long, dst long"), "similar-links")
    reached = components(found.select("src", "dst"), run_folder(spark, "similar-components"))
    counted = found.groupBy(F.col("src").alias("vertex")).agg(F.sum("links").alias("links"))
    linked = reached.join(counted, "vertex", "left").withColumnRenamed("vertex", "copy_of")
    named = signed.select("id", "sign").join(classes.select("sign", F.col("id").alias("copy_of")), "sign").join(linked, "copy_of", "left")
    return named.select(
        F.col("id").alias(id_col), "copy_of", F.coalesce("component", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of similar texts, the one with the smallest id."""
    found = join_similar(docs, id_col, text_col)
    return docs.join(found.where(F.col(id_col) != F.col("class_id")).select(id_col), id_col, "left_anti").select(*map(column, docs.columns))
