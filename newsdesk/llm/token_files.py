"""Token ids on disk: shards in ascending doc_id order, each one wavelet matrix file.

Documents are range-partitioned by doc_id, encoded where they land, and written
in shards of about ``SHARD_TOKENS`` ids, each holding whole documents. A shard
is written under a name of its own attempt and then renamed, so a repeated task
leaves the same files and no half-written one. A shard knows how many ids its
partition has before it, and a small table beside the shards how many ids there
are before each partition, so reading the files once gives every document's place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.wavelet import WaveletMatrix
from newsdesk.llm.word_cache import ID_BYTES, encoder

SHARD_TOKENS = 1 << 21
END_ID = 0
SUFFIX = ".wvmx"
BASES = "bases"


def arrow_address(folder: str) -> str:
    """``folder`` as Arrow names it: Spark's names for S3 differ."""
    return re.sub("^s3[an]://", "s3://", folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every row of ``docs`` (doc_id, text) and write the shards into ``folder``, a new folder all executors reach.

    ``tokenizer`` is the path of a tokenizers file; ``end_id`` follows each
    document. A null text counts as empty. Rows without doc_id come first;
    repeated rows are written each time. An empty table writes no shard.
    """
    shared, path = fs.FileSystem.from_uri(arrow_address(folder))
    shared.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            nonlocal shard, before
            doc_ids = pa.concat_arrays([own for own, _, _ in waiting])
            matrix = WaveletMatrix.build(
                np.concatenate([ids for _, ids, _ in waiting]), before=np.array([before]), lengths=np.concatenate([np.diff(bounds) for _, _, bounds in waiting]),
                doc_ids=pc.fill_null(doc_ids, 0).to_numpy(), has_id=doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8))
            name = f"{root}/part-{part:06d}-{shard:06d}"
            partial = f"{name}.{uuid.uuid4().hex}.partial"
            with store.open_output_stream(partial) as out:
                out.write(matrix.to_bytes())
            store.move(partial, name + SUFFIX)
            waiting.clear()
            shard, before = shard + 1, before + matrix.length

        for batch in batches:
            first = 0
            for ids, bounds in encoder(tokenizer).encode(batch.column("text"), end_id):
                waiting.append((batch.column("doc_id").slice(first, len(bounds) - 1), ids, bounds))
                first += len(bounds) - 1
                if sum(len(own) for _, own, _ in waiting) >= shard_tokens:
                    flush()
        if waiting:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([before], pa.int64())], ["part", "tokens"])

    totals = sorted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, "part int, tokens long").collect())
    bases = accumulate((tokens for _, tokens in totals), initial=0)
    (docs.sparkSession.createDataFrame([(part, base) for (part, _), base in zip(totals, bases)], "part int, base long")
     .coalesce(1).write.parquet(f"{folder}/{BASES}"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of shards, in no order: doc_id, start (ids of all documents before it), ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                matrix = WaveletMatrix.from_bytes(content.as_py())
                ids, lengths = matrix.decode().astype("<u4").tobytes(), matrix.extra["lengths"].tolist()
                places = list(accumulate(lengths, initial=0))
                part, before = int(path.as_py().rpartition("/part-")[2].partition("-")[0]), int(matrix.extra["before"][0])
                for first in range(0, len(lengths), 1_000):
                    rows = slice(first, min(first + 1_000, len(lengths)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * (rows.stop - first), pa.int32()),
                         pa.array(matrix.extra["doc_ids"][rows], mask=matrix.extra["has_id"][rows] == 0), pa.array(np.array(places[rows], np.int64) + before),
                         pa.array([ids[a * ID_BYTES:b * ID_BYTES] for a, b in zip(places[rows], places[first + 1:rows.stop + 1])], pa.binary())],
                        ["part", "doc_id", "place", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*" + SUFFIX).load(folder)
    bases = spark.read.schema("part int, base long").parquet(f"{folder}/{BASES}")
    return (files.select("path", "content").mapInArrow(read, "part int, doc_id long, place long, ids binary").join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "ids"))
