"""Packing of tokenized documents into sequences of fixed length: concatenate, then cut.

All documents form one long line of tokens. Pass one encodes them and notes each
document's place within its partition; the sums of the partitions' totals turn
that into a place in the whole line. Pass two cuts the line every
``sequence_length`` tokens, so only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.groups import staged
from newsdesk.llm.word_cache import ID_BYTES, as_binary, encoder

SEQUENCE_LENGTH = 4096
END_ID = 2
PIECE_FIELDS = (("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()))
BATCH_PIECES = 1_000


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each row's ids with ``end_id`` after them, its partition, and the ids before it in that partition."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_encoder, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for ids, bounds in texts_encoder.encode(batch.column("text"), end_id):
                rows = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), pa.array(np.full(rows, part, np.int32)), pa.array(before + bounds[:-1]), as_binary(ids, bounds)],
                    ["doc_id", "part", "place", "ids"])
                first, before = first + rows, before + int(bounds[-1])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, part int, place long, ids binary"))


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``sequence_length`` tokens.

    ``tokenizer`` is the path of a tokenizers file. A null or empty text is its
    end token alone; repeated rows are packed each time; an empty table gives no
    rows. Returns one row per piece: doc_id, start (its document's ids before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id,
    offset (its place in the sequence).
    """
    tokens = staged(tokenized(docs, tokenizer, end_id))
    totals = sorted(tokens.groupBy("part").agg(F.sum(F.length("ids") / ID_BYTES).cast("long")).collect())
    bases = list(accumulate((total for _, total in totals), initial=0))
    line = docs.sparkSession.createDataFrame([(part, base) for (part, _), base in zip(totals, bases)], "part int, base long")
    placed = tokens.join(F.broadcast(line), "part").select("doc_id", (F.col("base") + F.col("place")).alias("place"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = []
        for batch in batches:
            for doc_id, place, ids in zip(*(column.to_pylist() for column in batch.columns)):
                total, start = len(ids) // ID_BYTES, 0
                while start < total:
                    sequence, offset = divmod(place + start, sequence_length)
                    length = min(total - start, sequence_length - offset)
                    pieces.append((doc_id, start, length, ids[start * ID_BYTES:(start + length) * ID_BYTES], total, sequence, offset))
                    start += length
                    if len(pieces) == BATCH_PIECES:
                        yield _piece_batch(pieces)
                        pieces = []
        yield _piece_batch(pieces)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pieces) if pieces else [()] * len(PIECE_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, PIECE_FIELDS)], [name for name, _ in PIECE_FIELDS])
