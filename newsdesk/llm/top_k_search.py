"""Exact search for the highest inner products, as a Voronoi nearest-neighbour join.

With one more component, chosen so that all candidates have the same length, the
highest inner products become the smallest distances, and distances obey the
triangle inequality. Some vectors serve as pivots. Each query and each candidate
belongs to its nearest pivot, and a summary holds, for each pivot, how far its
queries reach and how near its nearest candidates are. That bounds how far the
neighbours of a group of queries can be, and so which distances from their pivot
the candidates of each other group can have. All other candidates are skipped
when the stored vectors are read; the rest are compared with the queries.

Queries travel, candidates don't: a block with a bounded number of queries is
sent to all tasks, which compare it with the candidates that they read and keep
its best ones. The blocks follow one another until all queries are answered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.llm.groups import staged
from newsdesk.llm.vectors import integer_vectors, matrix

BEST = 5
SCALE = 256
PIVOTS = 32
BLOCK_QUERIES = 1 << 16
CHUNK = 1 << 11
SLACK = 1e-6
NONE = -(1 << 62)
RESULT = "query_id long, rank int, vec_id long, score long"


def _gaps(vectors: np.ndarray, rest: np.ndarray, pivots: np.ndarray, pivots_rest: np.ndarray) -> np.ndarray:
    """Distances of vectors from pivots; ``rest`` is the component that was added to each."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ pivots.T) + (pivots ** 2).sum(1) + (rest[:, None] - pivots_rest) ** 2
    return np.sqrt(np.maximum(squares, 0))


def _added(vectors: np.ndarray, length: float) -> np.ndarray:
    """The component that brings each candidate to ``length``."""
    return np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0))


def _grouped(vectors: DataFrame, pivots: np.ndarray, length: float, dimensions: int) -> DataFrame:
    """Every vector with its nearest pivot and the distance from it, as a candidate and as a query."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots_rest = _added(pivots, length)
        for batch in batches:
            own, columns = matrix(batch.column("v"), dimensions), []
            for rest in (_added(own, length), np.zeros(len(own))):
                gaps = _gaps(own, rest, pivots, pivots_rest)
                nearest = gaps.argmin(1) if len(own) else np.zeros(0, np.int64)
                columns += [pa.array(nearest.astype(np.int32)), pa.array(gaps[np.arange(len(own)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["vec_id", "v", "is_query", "pivot", "gap", "query_pivot", "query_gap"])

    return vectors.mapInArrow(place, "vec_id long, v binary, is_query boolean, pivot int, gap double, query_pivot int, query_gap double")


def reachable_gaps(between: np.ndarray, reach: np.ndarray, nearest: list[tuple[int, float]], best: int) -> tuple[np.ndarray, np.ndarray]:
    """For each group of queries and group of candidates: the least and greatest distance from its pivot of a candidate that can matter.

    ``between`` holds the pivots' distances from each other, ``reach`` how far
    each group's queries are from their pivot at most, ``nearest`` the groups
    and distances from the pivot of at least ``best`` candidates besides any
    query's own; fewer mean that every candidate matters.
    """
    if len(nearest) < best:
        return np.zeros(between.shape), np.full(between.shape, np.inf)
    groups, gaps = np.array([g for g, _ in nearest]), np.array([gap for _, gap in nearest])
    farthest = np.sort(between[:, groups] + gaps, 1)[:, best - 1] + reach
    near, far = between - (reach + farthest)[:, None], between + (reach + farthest)[:, None]
    return near * (1 - SLACK) - SLACK, far * (1 + SLACK) + SLACK


def _query_blocks(counts: dict[int, int], block_queries: int) -> Iterator[tuple[list[int], Column]]:
    """(pivots, condition) of each block of about ``block_queries`` queries: whole groups, or a part of a large one."""
    group, waiting, size = F.col("query_pivot"), [], 0
    for pivot, count in sorted(counts.items()):
        parts = -(-count // block_queries)
        if parts > 1:
            for part in range(parts):
                yield [pivot], (group == pivot) & (F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)) == part)
            continue
        if size + count > block_queries:
            yield waiting, group.isin(waiting)
            waiting, size = [], 0
        waiting, size = [*waiting, pivot], size + count
    if waiting:
        yield waiting, group.isin(waiting)


def _best_in_block(candidates: DataFrame, queries: pa.Table, near: np.ndarray, far: np.ndarray, best: int, dimensions: int) -> DataFrame:
    """The ``best`` candidates of every row of ``queries``, of those that each task reads."""
    vectors, owners = matrix(queries.column("v").combine_chunks(), dimensions), queries.column("vec_id").to_numpy()
    pivots = queries.column("query_pivot").to_numpy()
    groups = [np.flatnonzero(pivots == pivot) for pivot in np.unique(pivots)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.full((len(owners), best), NONE), np.zeros((len(owners), best), np.int64)
        for batch in batches:
            order = np.argsort(batch.column("vec_id").to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            rows, names = matrix(batch.column("v"), dimensions), batch.column("vec_id").to_numpy()
            pivot, gap = batch.column("pivot").to_numpy(), batch.column("gap").to_numpy()
            for group in groups:
                own = pivots[group[0]]
                needed = np.flatnonzero((gap >= near[own, pivot]) & (gap <= far[own, pivot]))
                for first in range(0, len(needed), CHUNK):
                    chunk = needed[first:first + CHUNK]
                    for some in np.array_split(group, -(-len(group) // CHUNK)):
                        _keep_best(scores, ids, some, vectors[some] @ rows[chunk].T, names[chunk], owners[some])
        query, place = np.nonzero(scores > NONE)
        for first in range(0, max(len(query), 1), 1 << 16):
            at = (query[first:first + (1 << 16)], place[first:first + (1 << 16)])
            yield pa.RecordBatch.from_arrays([pa.array(at[0].astype(np.int32)), pa.array(ids[at]), pa.array(scores[at])], ["query", "vec_id", "score"])

    return candidates.select("vec_id", "v", "pivot", "gap").mapInArrow(search, "query int, vec_id long, score long")


def _keep_best(scores: np.ndarray, ids: np.ndarray, queries: np.ndarray, products: np.ndarray, names: np.ndarray, owners: np.ndarray) -> None:
    """Merge the inner products of some queries with candidates, sorted by name, into the queries' best."""
    best = scores.shape[1]
    products[owners[:, None] == names] = -np.inf
    better = np.flatnonzero(products.max(1) >= scores[queries, -1])
    products, own = products[better], queries[better]
    # One number holds score and place, so that the smaller name wins a tie.
    marks = np.where(np.isinf(products), 0, products).astype(np.int64) * CHUNK + (CHUNK - 1 - np.arange(len(names)))
    marks[np.isinf(products)] = NONE
    if len(names) > best:
        marks = -np.partition(-marks, best - 1, axis=1)[:, :best]
    every = np.concatenate([scores[own], np.where(marks == NONE, NONE, marks // CHUNK)], 1)
    named = np.concatenate([ids[own], names[np.where(marks == NONE, 0, CHUNK - 1 - marks % CHUNK)]], 1)
    order = np.lexsort((named, -every), axis=1)[:, :best]
    scores[own], ids[own] = np.take_along_axis(every, order, 1), np.take_along_axis(named, order, 1)


def highest_products(rows: DataFrame, is_query: Column, best: int = BEST, scale: int = SCALE, pivots: int = PIVOTS,
                     block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each query, the ``best`` rows with the highest inner product.

    ``rows`` has vec_id and embedding; ``is_query`` tells which rows are queries.
    Every other row is a candidate, other queries too, but none with the query's
    own id. Components count as ``floor(scale * x)``, and of vectors of unequal
    length the missing components as 0. Equal scores rank by vec_id. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows
    without vec_id. A repeated row is a candidate each time but a query once.

    Returns query_id, rank (from 1), vec_id, score; without queries no rows.
    """
    spark = rows.sparkSession
    dimensions = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)
    vectors = integer_vectors(rows, scale, dimensions, shorter=True).withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(pivots).select("v").toArrow().column("v").combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], RESULT)
    pivot_vectors = matrix(sample, dimensions)

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.sqrt((matrix(batch.column("v"), dimensions) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([pa.array([lengths.max(initial=0.0)])], ["length"])

    length = vectors.select("v").mapInArrow(longest, "length double").agg(F.max("length")).first()[0]
    grouped = staged(_grouped(vectors, pivot_vectors, length, dimensions))

    queries = grouped.where("is_query").select("vec_id", "v", "query_pivot", "query_gap").distinct()
    groups = queries.groupBy("query_pivot").agg(F.count("*"), F.max("query_gap")).collect()
    # A query's own id is no candidate, so one name more than needed must be near.
    nearest = grouped.groupBy("vec_id").agg(F.min(F.struct("gap", "pivot")).alias("at")).select("vec_id", "at.*").withColumn(
        "place", F.row_number().over(Window.partitionBy("pivot").orderBy("gap", "vec_id"))).where(F.col("place") <= best + 1)
    summary = [(row.pivot, row.gap) for row in nearest.select("pivot", "gap").collect()]
    between = _gaps(pivot_vectors, _added(pivot_vectors, length), pivot_vectors, _added(pivot_vectors, length))
    reach = np.zeros(len(pivot_vectors))
    for pivot, _, gap in groups:
        reach[pivot] = gap
    near, far = reachable_gaps(between, reach, summary, best + 1)

    found = []
    for own, condition in _query_blocks({pivot: count for pivot, count, _ in groups}, block_queries):
        block = queries.where(condition).toArrow()
        lowest, highest = (F.array(*map(F.lit, bound.tolist())) for bound in (near[own].min(0), far[own].max(0)))
        needed = grouped.where((F.col("gap") >= F.get(lowest, F.col("pivot"))) & (F.col("gap") <= F.get(highest, F.col("pivot"))))
        ranked = _best_in_block(needed, block, near, far, best, dimensions).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= best)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(block)), pa.int32()), "query_id": block.column("vec_id")}))
        found.append(staged(ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")))
    return reduce(DataFrame.unionAll, found, spark.createDataFrame([], RESULT))
