"""Exact deduplication of documents by recipes of content-defined chunks.

White space is deleted from each text, and the rest is cut where a hash of the
last bytes matches a pattern, so equal passages give equal chunks wherever they
stand. A text becomes a recipe: the ordered list of its chunks' identifiers.
Two texts are equal exactly when their recipes are, provided no identifier
stands for two different chunks; that is verified on the chunks' bytes. Only
distinct chunks are shuffled, each once per task; documents are grouped and
joined by recipe and never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.groups import attach, keep_chosen, staged, text_mark

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEAN_CHUNK = 4096
MAX_CHUNK = 1 << 16
ID_BYTES = 16
_GEAR = np.uint64(0x9E3779B97F4A7C15)

Digest = Callable[[bytes, int], bytes]


def blake(chunk: bytes, attempt: int) -> bytes:
    """A chunk's identifier; each ``attempt`` gives an independent hash."""
    return hashlib.blake2b(chunk, digest_size=ID_BYTES, salt=attempt.to_bytes(8, "little")).digest()


def cut(text: bytes) -> list[bytes]:
    """Split ``text`` after each eight-byte window whose hash is 0 modulo ``MEAN_CHUNK``.

    A stretch without such a window is cut every ``MAX_CHUNK`` bytes.
    """
    if len(text) < 16:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)
    hashes = np.ascontiguousarray(windows).view("<u8").ravel() * _GEAR
    ends = (np.flatnonzero(hashes >> np.uint64(64 - (MEAN_CHUNK.bit_length() - 1)) == 0) + 8).tolist()
    chunks, start = [], 0
    for end in [*ends, len(text)]:
        while end - start > MAX_CHUNK:
            chunks.append(text[start:start + MAX_CHUNK])
            start += MAX_CHUNK
        if end > start:
            chunks.append(text[start:end])
            start = end
    return chunks


def _solid_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in pc.fill_null(batch.column("text").cast(pa.large_binary()), b""):
        yield text.as_py().translate(None, WHITE_SPACE)


def _recipes(docs: DataFrame, attempt: int, digest: Digest) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, hashes = [], []
            for text in _solid_texts(batch):
                recipes.append(b"".join(digest(chunk, attempt) for chunk in cut(text)))
                hashes.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), batch.column("n_points"), pa.array(recipes, pa.binary()), pa.array(hashes, pa.string())],
                ["doc_id", "mark", "n_points", "recipe", "text_sha256"])

    points = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_mark().alias("mark"), F.col("text").cast("string").alias("text"), points)
            .mapInArrow(write, "doc_id long, mark long, n_points long, recipe binary, text_sha256 string"))


def _ambiguous(docs: DataFrame, attempt: int, digest: Digest) -> bool:
    """Whether some identifier stands for two different chunks."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {(digest(chunk, attempt), chunk) for text in _solid_texts(batch) for chunk in cut(text)}
            ids, found = zip(*own) if own else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(found, pa.binary())], ["id", "chunk"])

    distinct = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(chunks, "id binary, chunk binary")
    clashes = distinct.groupBy("id").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low != high")
    return not clashes.isEmpty()


def _grouped(docs: DataFrame, digest: Digest) -> DataFrame:
    """Every row with its group of equal texts: size, and id and mark of the text that stays."""
    attempt = 0
    while _ambiguous(docs, attempt, digest):
        attempt += 1
    rows = staged(_recipes(docs, attempt, digest))
    rank = F.struct(F.col("doc_id").isNotNull(), "n_points", -F.col("doc_id"), "mark")
    groups = rows.groupBy("recipe").agg(F.max_by(F.struct("doc_id", "mark"), rank).alias("stays"), F.count("*").alias("group_size"))
    return attach(rows, groups, "recipe", "group_size", "mark")


def equal_texts(docs: DataFrame, digest: Digest = blake) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the group of equal texts it belongs to.

    Texts are equal when they match after deleting ASCII white space; null counts
    as empty, and empty texts are equal to each other. Of a group stays the text
    with the most code points, then the smallest doc_id. Rows that repeat the id
    of that text are all marked as kept. A null doc_id stays only if its whole
    group has none.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    keep_id = F.col("stays.doc_id")
    return _grouped(docs, digest).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns kept."""
    chosen = _grouped(docs, blake).where(F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("mark") == F.col("stays.mark")))
    return keep_chosen(docs, chosen)
