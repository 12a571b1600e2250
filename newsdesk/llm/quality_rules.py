"""Rule-based quality filter: simple text counts, then a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed n-grams: one of trusted
documents, one of the whole corpus. A document's score is the mean log ratio
of its n-grams, so long and short texts share one scale, and every document
below a fixed threshold is rejected. No step draws random numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.ngrams import features, mean_weight, text_blocks
from newsdesk.llm.url_filter import bloom_filter, probably_in

BUCKETS = 1 << 16
PSEUDO_COUNT = 50.0
THRESHOLD = -0.14
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, ratio double, kept boolean")
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice among ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, reach = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, reach)
            reach = start + 3
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket in the texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data, offsets in text_blocks(batch.column("text")):
                counts += np.bincount(features(data, offsets, BUCKETS)[1], minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def corpus_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket: trusted documents against all of ``docs``.

    The corpus side counts every document, the trusted side every document of
    ``docs`` listed in ``trusted.doc_id``. The list may be of any size: a Bloom
    filter of it drops most other documents where they are read, and an exact
    join drops the rest, so few other texts are moved. Each bucket gets
    ``PSEUDO_COUNT`` extra occurrences on both sides, which keeps rare n-grams
    near a ratio of zero.
    """
    corpus = bucket_counts(docs)
    listed = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    maybe = docs.select("doc_id", "text").where(probably_in(F.col("doc_id"), *bloom_filter(listed, "trusted_id")))
    target = bucket_counts(maybe.join(listed.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left_semi"))
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    return np.log((target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)).astype(np.float32)


def judge(text: Column, ratio: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """The rules' counts and verdict for one text, as a struct of ``RULES_TYPE``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows.
    ``kept``: not ``base_failed`` and a mean log ratio of at least
    ``threshold``. A null text counts as empty and fails.
    """
    def judged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [_judge_block(*block, ratio, threshold) for block in text_blocks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _ARROW_TYPE)

    judged.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(judged, RULES_TYPE)(text)


_ARROW_TYPE = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                         ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                         ("ratio", pa.float64()), ("kept", pa.bool_())])


def _judge_block(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray, threshold: float) -> pa.Array:
    def per_text(flags: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(flags)])
        return running[offsets[1:]] - running[offsets[:-1]]

    raw = data.tobytes()
    texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    words = [text.split() for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    repeated = np.array([repeated_words(w) for w in words], np.int64)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    score = mean_weight(data, offsets, ratio)
    columns = [n_words, per_text(~_SPACE[data] & ~_CONTINUES[data]), per_text(_SYMBOL[data]),
               np.array([duplicate_lines(t) for t in texts], np.int64), repeated, failed, score,
               ~failed & (score >= threshold)]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_TYPE)], fields=list(_ARROW_TYPE))
