"""Find near copies by SimHash fingerprints, with a hierarchical index in Gray order.

A text's fingerprint has a bit set where more than half of its runs of four words have
it set in their hash. Two texts are linked when their fingerprints differ in few bits.

The upper nodes of the index are masked bit patterns. The bits are cut into blocks, and
each mask leaves out as many blocks as bits may differ, so linked fingerprints share a node
under at least one mask. Inside a node the fingerprints are sorted by Gray rank, which
puts like ones together, and small runs of them are factored into lower nodes that know
the bits their members have in common. A search compares node with node from the top: it
leaves out a pair of nodes as soon as the common bits differ too often, or when all their
members are linked already. Equal fingerprints are one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm import blocks
from tickstream.llm.tables import stored
from tickstream.operators.graph import components
from tickstream.session import run_folder

WORDS, SEED, DISTANCE = 4, 42, 4
#: Blocks are chosen so that an upper node holds about this many unrelated fingerprints at most.
SMALL = 64
#: Fingerprints searched at a time; nodes with more are searched part against part.
PART = 1 << 16
#: Members of a lower node.
FAN = 4
#: Pairs of nodes compared at a time.
PAIRS = 1 << 15

NO_SPACE = bytes(b for b in range(128) if b not in b" \t\n\v\f\r")


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text whose words are parted by spaces; a text without words has 0.

    Long texts are hashed a piece at a time. Fewer than four words are one run.
    """
    votes, runs, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        end = text.find(b" ", start + blocks.PIECE_BYTES)
        end = len(text) if end < 0 else end
        words, start = words[1 - WORDS:] + text[start:end].split(), end
        if len(words) < WORDS and (runs or start < len(text) or not words):
            continue
        joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        first, last = (ends - sizes)[: max(1, len(words) - WORDS + 1)], ends[min(WORDS, len(words)) - 1:]
        hashes = [xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())]
        votes += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        runs += len(hashes)
    return int.from_bytes(np.packbits(votes * 2 > runs).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks.folded(batches, NO_SPACE):
        prints = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])


def masks(prints: int, distance: int = DISTANCE, small: int = SMALL) -> list[int]:
    """Masks of which at least one covers no differing bit of any two linked fingerprints."""
    cuts = next(n for n in count(distance + 1) if prints <= small << 64 * (n - distance) // n)
    edges = [64 * i // cuts for i in range(cuts + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, cuts - distance)]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray code."""
    for shift in (32, 16, 8, 4, 2, 1):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking entries ``a`` with ``b``: each entry has the least place of its component."""
    while True:
        one, two = label[a], label[b]
        if np.array_equal(one, two):
            return label
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(label, label[label]):
            label = label[label]


def linked(nodes: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """Label the components of fingerprints that lie in the same node and differ in at most ``distance`` bits.

    Both arrays are sorted by node, then by Gray rank.
    """
    label = np.arange(len(prints))
    # Neighbours in the Gray order of the rotated patterns join most of a dense group before any search.
    for turn in range(0, 64, 8):
        turned = prints << np.uint64(turn) | prints >> np.uint64(64 - turn) if turn else prints
        order = np.lexsort([gray_rank(turned), nodes])
        a, b = order[:-1], order[1:]
        beside = (nodes[a] == nodes[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        label = _united(label, a[beside], b[beside])

    # Bits that all members of a lower node have set, bits that any has set, and where its members begin.
    levels = [(prints, prints, None)]
    owner = nodes
    while len(owner) > len(tops := np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))):
        place = np.arange(len(owner)) - np.repeat(tops, np.diff(tops, append=len(owner)))
        heads = np.flatnonzero(place % FAN == 0)
        ones, some, _ = levels[-1]
        levels.append((np.bitwise_and.reduceat(ones, heads), np.bitwise_or.reduceat(some, heads), np.append(heads, len(owner))))
        owner = owner[heads]

    def settled() -> list[np.ndarray]:
        """The component of each lower node whose members are all in one, else a number of its own."""
        low, high, out = label, label, [label]
        for _, _, heads in levels[1:]:
            low, high = np.minimum.reduceat(low, heads[:-1]), np.maximum.reduceat(high, heads[:-1])
            out.append(np.where(low == high, low, -1 - np.arange(len(low))))
        return out

    known = settled()
    first, second = (step.ravel() for step in np.indices((FAN, FAN)))
    waiting = [(len(levels) - 1, np.arange(len(owner)), np.arange(len(owner)))]
    while waiting:
        level, a, b = waiting.pop()
        if not level:
            merged = _united(label.copy(), a, b)
            if not np.array_equal(merged, label):
                label, known = merged, settled()
            continue
        if len(a) > PAIRS:
            waiting.append((level, a[PAIRS:], b[PAIRS:]))
            a, b = a[:PAIRS], b[:PAIRS]
        heads, (ones, some, _), part = levels[level][2], levels[level - 1], known[level - 1]
        below_a, below_b = (heads[a][:, None] + first), (heads[b][:, None] + second)
        real = (below_a < heads[a + 1][:, None]) & (below_b < heads[b + 1][:, None]) & (below_a <= below_b)
        below_a, below_b = below_a[real], below_b[real]
        open_ = (part[below_a] != part[below_b]) | ((part[below_a] < 0) & (below_a == below_b))
        below_a, below_b = below_a[open_], below_b[open_]
        apart = (ones[below_a] & ~some[below_b]) | (ones[below_b] & ~some[below_a])
        near = np.bitwise_count(apart) <= distance
        if near.any():
            waiting.append((level - 1, below_a[near], below_b[near]))
    return label


def _links(table: pa.Table) -> pa.Table:
    """An edge from each fingerprint's id to the first one of its component, for the nodes of one group."""
    nodes, prints = table.column("node").to_numpy(), table.column("print").to_numpy().view(np.uint64)
    order = np.lexsort([gray_rank(prints), nodes])
    label = linked(nodes[order], prints[order])
    ids, moved = table.column("id").to_numpy()[order], np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"src": ids[moved], "dst": ids[label[moved]]})


def link_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part: int = PART) -> DataFrame:
    """The fingerprint of every document and the smallest id that its links lead to.

    Columns: the id, ``fingerprint`` (16 hex digits) and ``component_id``. Null and empty
    texts have fingerprint zero and are linked like any other. Ids are integers; rows
    without an id are left out, repeated rows stay.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(_fingerprints, "id long, print long"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")

    total = distinct.count()
    patterns = F.explode(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks(total))))
    members = distinct.withColumn("mask", patterns).select("id", "print", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("node"))
    overfull = stored(members.groupBy("node").count().where(F.col("count") > part), "overfull-nodes")
    # Each part of an overfull node meets itself and every other part once.
    parts = F.coalesce(F.ceil(F.col("count") / part), F.lit(1)).cast("int")
    meets = members.join(overfull, "node", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    meets = meets.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    node = F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other"))
    grouped = meets.select("id", "print", node.alias("node")).groupBy(F.pmod("node", F.lit(1 + total * len(masks(total)) // part)))
    edges = stored(grouped.applyInArrow(_links, "src long, dst long"), "fingerprint-links")

    reached = components(edges, run_folder(docs.sparkSession, "fingerprint-components"))
    named = distinct.join(reached, distinct["id"] == reached["vertex"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
