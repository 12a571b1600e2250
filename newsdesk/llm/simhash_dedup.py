"""Near-duplicate documents by 64-bit fingerprints, found with a Golay code.

A fingerprint's bits are the majority votes of its word shingles' hashes. Two
fingerprints link when at most two bits differ. To find links without comparing
all pairs, the 64 bits are cut into three segments. However two errors fall,
some segment is without error while the next one (in a circle) has at most one.
The pair (clean segment, codeword near the next segment) is the join key: the
binary Golay code puts every 23-bit word within three bits of exactly one
codeword, so a word one bit away is within four bits of that codeword. Each
fingerprint is filed under its nearest codeword and looks under all codewords
within four bits, one or six of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.components import components
from newsdesk.llm.groups import attach, keep_chosen, staged, text_mark

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b110001110101
_SLICE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' XXH64 hashes; 0 for a text without words.

    A-Z count as lower case, words are runs without ASCII white space, repeated
    shingles count each time, and a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, total = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:total].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    for first in range(0, total, _SLICE):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles[first:first + _SLICE], repeat(HASH_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _syndromes() -> np.ndarray:
    """Syndrome of each single bit of a 23-bit word."""
    found = []
    for bit in range(23):
        rest = 1 << bit
        while rest >= 1 << 11:
            rest ^= GOLAY_POLYNOMIAL << (rest.bit_length() - 12)
        found.append(rest)
    return np.array(found)


def _error_table() -> np.ndarray:
    """For each syndrome: the error of up to three bits, then the errors of four bits (or 0s)."""
    bits, table, used = _syndromes(), np.zeros((1 << 11, 6), np.int64), np.zeros(1 << 11, int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = int(np.bitwise_xor.reduce(bits[list(places)])) if places else 0
            table[syndrome, used[syndrome]] = sum(1 << p for p in places)
            used[syndrome] += 1
    table[used == 1, 1:] = -1
    return table


_BIT_SYNDROMES = _syndromes()
_ERRORS = _error_table()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, the nearest first; -1 where there are fewer."""
    syndrome = np.zeros(len(words), np.int64)
    for bit in range(23):
        syndrome ^= ((words >> bit) & 1) * _BIT_SYNDROMES[bit]
    errors = _ERRORS[syndrome]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def join_keys(prints: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) of every key of the fingerprints."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    rows, keys = [], []
    for k, clean in enumerate(parts):
        index = near_codewords(parts[(k + 1) % 3])[:, :1 if nearest_only else None]
        row, column = np.nonzero(index >= 0)
        rows.append(row)
        keys.append((k << 34) | (clean[row] << 12) | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame, nearest_only: bool) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, keys = join_keys(values.view(np.uint64), nearest_only)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "print"])

    return prints.select("print").mapInArrow(expand, "key long, print long")


def links(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints in ``prints.print`` that differ in at most ``MAX_BITS`` bits."""
    filed, looking = _keyed(prints, True).toDF("key", "a"), _keyed(prints, False).toDF("key", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return filed.join(looking, (filed["key"] == looking["key"]) & close).select("a", "b").distinct()


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "mark", "print"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_mark().alias("mark"), F.col("text").cast("string").alias("text"))
            .mapInArrow(write, "doc_id long, mark long, print long"))


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row with its fingerprint and the first document (null id last, id, mark) of its component."""
    rows = staged(_fingerprints(docs, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("first")
    prints = staged(rows.groupBy("print").agg(first, F.count("*").alias("documents")))
    roots = components(staged(links(prints)))
    rooted = staged(prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
                    .withColumn("root", F.coalesce("root", "print")))
    whole = rooted.groupBy("root").agg(F.min("first").alias("stays"), F.count("*").alias("prints"))
    answers = attach(rooted.select("print", "documents", "root"), whole, "root", "prints", "print")
    return attach(rows, staged(answers.select("print", "documents", "stays")), "print", "documents", "mark")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its fingerprint and its component.

    ``component_id`` is the smallest doc_id reachable over links, its own
    included; it is null only if all ids in the component are. Null texts count
    as empty; all texts without words share the fingerprint 0.

    Returns doc_id, fingerprint (16 lower-case hex digits), component_id.
    """
    return _grouped(docs, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("stays.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest doc_id, all columns kept."""
    chosen = _grouped(docs, shingle_words).where(F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("mark") == F.col("stays.mark")))
    return keep_chosen(docs, chosen)
