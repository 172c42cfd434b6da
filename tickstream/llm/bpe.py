"""Byte-pair encoding through a table of distinct words.

Texts are split at ASCII white space, which no token of the supported vocabularies
crosses. Each distinct word of a block of texts is encoded once, and its ids are
laid out at all positions of the word. Blocks are encoded where they are read, without
a shuffle. Decoding looks each id up in the table of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from tickstream.llm import blocks
from tickstream.llm.tables import with_plain_names

#: Texts encoded at a time, in bytes. Larger pieces repeat fewer words but take more memory.
PIECE_BYTES = 2 << 20


def load(tokenizer_json: str) -> Tokenizer:
    """A tokenizer from the content of its JSON file, without truncation or padding."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.ChunkedArray) -> pa.Array:
    """The ids of each text as bytes: every distinct word is encoded once and joined back by position."""
    codes, distinct, counts = blocks.words(texts)
    # The library's own results are large, so only a few are held at a time.
    ids = [
        np.array(e.ids, "<u4")
        for start in range(0, len(distinct), 10_000)
        for e in tokenizer.encode_batch_fast(distinct.slice(start, 10_000).to_pylist(), add_special_tokens=False)
    ]
    sizes = np.array([len(i) for i in ids], np.int64)
    table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), np.concatenate([*ids, np.zeros(0, "<u4")]))
    laid = table.take(pa.array(codes)).flatten().to_numpy()
    upto = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer((4 * upto).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(laid, "<u4"))]
    )


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, little-endian unsigned 32-bit integers.

    Equals the tokenizer's own result without added special tokens. A null or empty
    text has no ids; repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_json)
        for piece in blocks.pieces(batches, PIECE_BYTES):
            ids = encode_texts(tokenizer, pa.chunked_array([piece.column("text")]))
            yield pa.RecordBatch.from_arrays([piece.column("id"), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the pieces of the ids joined by spaces, special tokens included.

    This is the decoding of tokenizers without a decoder of their own. An input
    column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    names, plain = encoded.columns, with_plain_names(encoded)
    place = names.index(ids_col)
    schema = StructType([*plain.schema, StructField("decoded", StringType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_json)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = part.column(place).to_pylist()
                ids = np.frombuffer(b"".join(v or b"" for v in values), "<u4")
                ends = np.cumsum([0, *(len(v or b"") // 4 for v in values)]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces.take(pa.array(ids))), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return plain.mapInArrow(look_up, schema).toDF(*names, "decoded")
