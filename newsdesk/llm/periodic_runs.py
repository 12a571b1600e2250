"""Periodic runs in texts: stretches of words that repeat a passage several times in a row.

The search follows the dictionary of basic factors: for each length that is a
power of two, equal factors (stretches of that many words) share a number, made
from the numbers of their two halves. The next occurrence of a factor within
twice its length is part of an arithmetic progression whose step is a period. A
stretch with at least four periods holds three equal factors, one step apart, at
the first length not below its period, so such triples propose all periods. Each
proposal is extended as far as words one period apart agree, and equal ones
become one run. Factors that occur once in their text are dropped, since no
longer factor that starts with them can repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.ngrams import text_blocks

MIN_PERIODS = 4
MIN_WORDS = 6
BLOCK_BYTES = 1 << 22
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and a number for each of those that equal keys share."""
    _, numbers, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = times[numbers] > 1
    return repeated, numbers[repeated]


def proposed_periods(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of factors that recur twice, one period apart, inside one text.

    ``words`` holds a number for each word, ``text`` the text it stands in.
    """
    repeated, numbers = _numbered(text * (words.max(initial=0) + 1) + words)
    places, size = np.flatnonzero(repeated), 1
    while len(places):
        order = np.argsort(numbers, kind="stable")
        place, number = places[order], numbers[order]
        step = np.diff(place)
        triple = (number[2:] == number[:-2]) & (step[1:] == step[:-1]) & (2 * step[:-1] > size) & (step[:-1] <= size)
        yield place[:-2][triple], step[:-1][triple]
        named = np.full(len(words), -1)
        named[places] = numbers
        whole = places + 2 * size <= len(words)
        whole[whole] = (text[places[whole]] == text[places[whole] + 2 * size - 1]) & (named[places[whole] + size] >= 0)
        first = places[whole]
        repeated, numbers = _numbered(named[first] * len(words) + named[first + size])
        places, size = first[repeated], 2 * size


def find_runs(words: np.ndarray, text: np.ndarray, bounds: np.ndarray, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> np.ndarray:
    """(text, start, length, period) of every run, in this order; text k has the words from bounds[k] to bounds[k + 1].

    A run is as long as its smallest period lasts, and has at least
    ``min_periods`` (four or more) periods and ``min_words`` words.
    """
    places, periods = map(np.concatenate, zip((np.empty(0, np.int64),) * 2, *proposed_periods(words, text)))
    order = np.lexsort((places, periods, text[places]))
    places, periods = places[order], periods[order]
    owners, runs = text[places], []
    edges = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(periods, prepend=-1) != 0)).tolist()
    for first, last in zip(edges, [*edges[1:], len(places)]):
        owner, period = owners[first], periods[first]
        own = words[bounds[owner]:bounds[owner + 1]]
        alike = np.zeros(len(own) - period + 2, np.int8)
        alike[1:-1] = own[period:] == own[:-period]
        starts, ends = np.flatnonzero(np.diff(alike) == 1), np.flatnonzero(np.diff(alike) == -1)
        found = np.unique(np.searchsorted(starts, places[first:last] - bounds[owner], "right") - 1)
        length = ends[found] - starts[found] + period
        for k in np.flatnonzero(length >= max(min_words, min_periods * period)).tolist():
            runs.append((owner, starts[found[k]], length[k], period))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a block of texts begin and end, and a number for each that equal words share."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(data[solid])])
    return starts, ends, words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one space."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    # The byte after a word is white space unless the text ends there; it serves as the space in front of the next one.
    inner = np.append(text[1:] == text[:-1], False) if len(text) else np.empty(0, bool)
    np.subtract.at(change, ends + inner, 1)
    kept = np.cumsum(change[:-1], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[ends[inner]] = 32
    sizes = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(spaced[kept])]).cast(pa.string())


def _block_runs(data: np.ndarray, offsets: np.ndarray, min_periods: int, min_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text of a block, and each text with every run cut down to its first period."""
    starts, ends, words = _words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    runs = find_runs(words, text, bounds, min_periods, min_words)
    owner, start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, bounds[owner] + start + period, 1)
    np.add.at(change, bounds[owner] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    spans = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], fields=list(RUN_TYPE))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32()), spans)
    return lists, _joined(data, offsets, starts[kept], ends[kept], text[kept])


def periodic_runs(docs: DataFrame, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> DataFrame:
    """Every periodic run of every row of ``docs`` (doc_id, text), and the texts without their repeats.

    Words are runs without ASCII white space, compared exactly and numbered from
    0. A run has at least ``min_periods`` (not below 4) repeats of its smallest
    period and ``min_words`` words, and no neighbouring word continues it. In
    ``collapsed`` each run keeps its first period only; the words are joined by
    one space. A null text counts as empty and has no runs; repeated rows are
    searched each time; a null doc_id stays null.

    Returns doc_id, runs (array of start, length, period, by start, then period),
    collapsed.
    """
    if min_periods < 4:
        raise ValueError("runs are only found from four periods on")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, rows), *_block_runs(data, offsets, min_periods, min_words)],
                                                 ["doc_id", "runs", "collapsed"])
                first += rows

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))
