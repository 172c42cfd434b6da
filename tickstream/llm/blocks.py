"""Blocks of documents: the unit in which texts meet corpus-wide tables.

A block is a few megabytes of texts in one compressed row. What a job must look
up for its texts (the ids of words, the probabilities of n-grams) is asked once per
block and distinct key, not once per occurrence. A key that makes up a third of a
corpus then costs no more rows than any other, and every group that a task
holds is bounded by the size of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Texts of a block, in bytes. A longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Texts whose words are held at a time, in bytes. Splitting them takes about 25 times as much memory.
PIECE_BYTES = 1 << 20

SCHEMA = "block long, docs binary"


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Bytes of each text in the last column; 0 for null."""
    return pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)


def pieces(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of texts, or one longer text, and 10,000 rows."""
    for batch in batches:
        upto = np.cumsum(text_bytes(batch), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            end = int(np.searchsorted(upto, before + size, side="right"))
            end = min(max(end, start + 1), start + 10_000)
            yield batch.slice(start, end - start)
            # Python workers wait for further tasks; what they no longer use goes back to the machine.
            pa.default_memory_pool().release_unused()
            start = end


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows, whose last column is a text, into blocks (block, docs).

    The block number is a hash of the block's content and place, so a scan that is
    repeated gives the same blocks, and one that changed in between is noticed.
    """
    held: list[pa.RecordBatch] = []
    size = made = 0
    for piece in pieces(batches):
        length = text_bytes(piece).sum()
        if held and size + length > BLOCK_BYTES:
            yield _block(held, made)
            held, size, made = [], 0, made + 1
        held.append(piece)
        size += length
    if held:
        yield _block(held, made)


def packed(rows: DataFrame) -> DataFrame:
    """``rows``, whose last column is a text, as a table of blocks."""
    return rows.mapInArrow(pack, SCHEMA)


def _block(held: list[pa.RecordBatch], made: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(held).replace_schema_metadata(None)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table.combine_chunks())
    docs = sink.getvalue().to_pybytes()
    number = xxhash.xxh3_64_intdigest(docs, seed=TaskContext.get().partitionId() << 20 | made)
    return pa.RecordBatch.from_arrays([pa.array([number - (1 << 63)], pa.int64()), pa.array([docs], pa.binary())], ["block", "docs"])


def unpacked(docs: bytes) -> pa.Table:
    """The rows of a block."""
    return pa.ipc.open_stream(docs).read_all()


def words(texts: pa.ChunkedArray, end: str | None = None) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Split texts at ASCII white space.

    Returns the word number of every position, the distinct words in order of
    appearance, and the positions per text. ``end`` is a word added to every text;
    null counts as an empty text.
    """
    texts = pc.fill_null(texts, "")
    if end is not None:
        texts = pc.binary_join_element_wise(texts, end, " ")
    codes, found, counts = [], [], []
    for chunk in texts.chunks:
        lists = pc.ascii_split_whitespace(chunk)
        flat, owner = lists.flatten(), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(flat), 0)
        found.append(flat.filter(real))
        counts.append(np.bincount(owner.filter(real).to_numpy(), minlength=len(chunk)))
    if not found:
        return np.zeros(0, np.int32), pa.array([], pa.string()), np.zeros(0, np.int64)
    encoded = pa.chunked_array(found).combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary, np.concatenate(counts)


def folded(batches: Iterator[pa.RecordBatch], kept: bytes) -> Iterator[pa.RecordBatch]:
    """Lower A-Z in the texts, the last column, and blank every ASCII character but those in ``kept``.

    Only ASCII characters change, each into another one, so the texts keep their places in the buffer.
    """
    table = bytes(b if b >= 128 or b in kept else 32 for b in bytes(range(256)).lower())
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        valid, offsets, data = texts.buffers()
        lowered = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
        changed = pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, lowered], offset=texts.offset)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], changed], batch.schema.names)
