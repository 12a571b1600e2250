"""Embedding vectors as integers, so that sums, products and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_component(dimensions: int) -> int:
    """The largest size of a component for which squared distances stay exact in 64-bit floats."""
    return 1 << ((50 - max(dimensions - 1, 1).bit_length()) // 2)


def integer_vectors(rows: DataFrame, scale: int, dimensions: int, shorter: bool = False) -> DataFrame:
    """(vec_id, v) of ``rows`` (vec_id, embedding): components as ``floor(scale * x)``, packed as 32-bit integers.

    Rows are left out if the id or the vector is null, a component is null or
    not finite, or the length is not ``dimensions``; with ``shorter``, shorter
    vectors stay. Components beyond ``largest_component`` are set to it.
    """
    top = largest_component(dimensions)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.columns
            values, offsets = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy().astype(np.int64)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            sizes = np.diff(offsets)
            fits = (vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
                    & (bad[offsets[1:]] == bad[offsets[:-1]]) & ((sizes <= dimensions) if shorter else (sizes == dimensions)))
            whole = np.clip(np.nan_to_num(np.floor(values * float(scale))), -top, top).astype("<i4").tobytes()
            kept = np.flatnonzero(fits)
            packed = [whole[4 * a:4 * b] for a, b in zip(offsets[kept].tolist(), offsets[kept + 1].tolist())]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(kept)), pa.array(packed, pa.binary())], ["vec_id", "v"])

    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(write, "vec_id long, v binary"))


def matrix(packed: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column that ``integer_vectors`` wrote, one a row; shorter ones end in zeros."""
    rows = packed.to_pylist()
    if any(len(row) != 4 * width for row in rows):
        rows = [row.ljust(4 * width, b"\0") for row in rows]
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), width).astype(np.float64)

