"""Text quality classifier: averaged subword embeddings with a softmax output.

Words, word pairs and character n-grams are hashed into buckets, each with a
learned vector. A document is the mean of its features' vectors, and a softmax
layer turns that mean into the chance of good quality. Both layers are trained
together by stochastic gradient descent on a bounded sample of labelled texts.

With two classes the score depends only on the projection of the mean vector
onto one direction, so scoring needs one number per bucket: its vector
projected onto that direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.ngrams import features, mean_weight, text_blocks

BUCKETS = 1 << 16
DIMENSIONS = 8
MAX_ROWS = 4_000
EPOCHS = 5
RATE = 10.0
SEED = 11


@dataclass(frozen=True)
class Model:
    """Per-bucket evidence for good quality (log odds) and the evidence of an empty text."""

    evidence: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that ``text`` is of good quality; null counts as empty."""
        evidence, bias = self.evidence, self.bias

        def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in columns:
                odds = [mean_weight(data, offsets, evidence) for data, offsets in text_blocks(texts)]
                yield pa.array(1 / (1 + np.exp(-np.concatenate([np.empty(0), *odds]) - bias)))

        scored.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(scored, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Train on the documents of ``docs`` that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``max_rows`` labelled ids are used, picked by a hash of the id; ids
    or labels that are null are left out. Only the texts' feature counts reach
    Spark's driver. Without labels every text scores 0.5.
    """
    sample = (labels.select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("int").alias("label"))
              .where("labelled_id IS NOT NULL AND label IN (0, 1)").groupBy("labelled_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
             .select("doc_id", "label", "text"))
    rows = texts.mapInArrow(_feature_counts, "doc_id long, label int, buckets binary, shares binary").collect()
    rows.sort(key=lambda row: (row.doc_id, row.buckets, row.label))
    return _train([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32), r.label) for r in rows])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets and their shares of its features."""
    for batch in batches:
        buckets, shares = [], []
        for data, offsets in text_blocks(batch.column("text")):
            owner, bucket = features(data, offsets, BUCKETS)
            order = np.argsort(owner, kind="stable")
            for own in np.split(bucket[order], np.searchsorted(owner[order], np.arange(1, len(offsets) - 1))):
                distinct, times = np.unique(own, return_counts=True)
                buckets.append(distinct.astype(np.int32).tobytes())
                shares.append((times / max(len(own), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            ["doc_id", "label", "buckets", "shares"])


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            bucket, share, label = rows[k]
            rate = np.float32(RATE * (1 - step / steps))
            step += 1
            mean = share @ vectors[bucket]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * 0.1 * np.outer(mean, error)
            bias -= rate * 0.01 * error
            vectors[bucket] -= rate * np.outer(share, back)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
