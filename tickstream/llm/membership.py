"""A Bloom filter that spares rows a shuffle when a join would drop them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has about this many bits for each member, and never more than ``MAX_BITS`` (8 MB).
BITS, MAX_BITS = 10, 1 << 26
#: Bits set for each member.
PROBES = 4


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each hash, one row for each probe."""
    hashes = hashes.view(np.uint64)
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(bits) for i in range(PROBES)])


def member_test(members: DataFrame, key: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test for tasks: which ``xxhash64`` values of keys may belong to ``members``.

    It never turns a member away. The filter is bounded: with more members than it has
    room for, it lets more rows pass, up to all of them.
    """
    count = members.count()
    bits = int(min(MAX_BITS, max(64, 1 << (BITS * count).bit_length())))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits, bool)
        for batch in batches:
            found[_places(batch.column(0).to_numpy(), bits)] = True
        words = np.packbits(found).view(np.int64)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["word", "bits"])

    words = members.select(F.xxhash64(key)).mapInArrow(marked, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    table = table.view(np.uint8)

    def may_belong(hashes: np.ndarray) -> np.ndarray:
        at = _places(hashes, bits)
        return (table[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)

    return may_belong
