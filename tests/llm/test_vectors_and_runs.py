"""Centroid clustering, exact search and periodic runs against brute force."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import centroid_clustering, periodic_runs, top_k_search
from newsdesk.llm.queries import run_digests
from newsdesk.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, v string"


def vector_rows(count, dimensions, groups, seed=5):
    """Made-up vectors around a few centres, with repeated rows, ties and rows that take no part."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(0, 1, (groups, dimensions))
    vectors = (centres[pick.integers(0, groups, count)] + pick.normal(0, 0.02, (count, dimensions))).astype(np.float32)
    vectors[1::9] = vectors[0]
    rows = [(k, vector.tolist(), 1, "x") for k, vector in enumerate(vectors)]
    odd = [(count, None, 1, "x"), (count + 1, [], 1, "x"), (count + 2, [float("nan")] + [0.0] * (dimensions - 1), 1, "x"),
           (count + 3, [None] + [0.0] * (dimensions - 1), 1, "x"), (count + 4, [float("-inf")] * dimensions, 1, "x"), (None, rows[0][1], 1, "x")]
    return rows + [rows[3], rows[3]], odd


def plain_clusters(ids, vectors, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda k: (hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest(), vectors[k].astype("<i4").tobytes()))
    centroids = vectors[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = squares.argmin(1)
        for k in range(len(centroids)) if left else ():
            if (own == k).any():
                centroids[k] = vectors[own == k].sum(0) // (own == k).sum()
    return own, squares.min(1), [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]


@pytest.mark.parametrize("clusters,rounds,store_every", [(8, 10, 20), (5, 7, 2), (1, 2, 20), (40, 3, 20)])
def test_clusters_match_plain_rounds(spark, clusters, rounds, store_every):
    rows, odd = vector_rows(30 if clusters == 40 else 400, 16, 9)
    got = centroid_clustering.cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), clusters, rounds, dimensions=16, store_every=store_every).collect()
    own, squares, hashes = plain_clusters([r[0] for r in rows], np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64), clusters, rounds)
    sums = np.bincount(own, squares)
    assert sorted(map(tuple, got)) == sorted(
        (row[0], k, s, int(sums[k]), int(squares.sum()), hashes[k]) for row, k, s in zip(rows, own.tolist(), squares.tolist()))


def test_bounds_follow_the_total_displacement():
    away_and_back = np.array([[[0.0], [100.0]], [[40.0], [100.0]], [[1.0], [100.0]]])
    one = np.array([0])
    assert not centroid_clustering.failed_bounds(away_and_back, one, one, np.array([5.0]), np.array([95.0]))[0]
    assert centroid_clustering.failed_bounds(away_and_back[:2], one, one, np.array([50.0]), np.array([60.0]))[0]
    assert centroid_clustering.failed_bounds(away_and_back, one, one - 1, np.array([0.0]), np.array([0.0]))[0]


def test_vectors_without_use_leave_nothing(spark):
    _, odd = vector_rows(4, 16, 1)
    for rows in (spark.createDataFrame(odd, SCHEMA), spark.createDataFrame([], SCHEMA)):
        assert centroid_clustering.cluster_vectors(rows, dimensions=16).count() == 0
        assert top_k_search.highest_products(rows.where("size(embedding) != 0"), F.col("vec_id") % 2 == 0).count() == 0


def test_components_are_floored_and_bounded(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001, 1e30, 0.0])], "vec_id long, embedding array<double>")
    assert np.frombuffer(integer_vectors(rows, 4, 4).first().v, "<i4").tolist() == [2, -1, 1 << 24, 0]


def plain_products(rows, every, best):
    width = max(len(r[1]) for r in rows)
    vectors = np.array([np.pad(np.floor(256 * np.array(r[1])), (0, width - len(r[1]))) for r in rows]).astype(np.int64)
    found = {}
    for k, row in enumerate(rows):
        if row[0] % every == 0:
            scores = vectors @ vectors[k]
            order = sorted((-s, r[0]) for s, r in zip(scores.tolist(), rows) if r[0] != row[0])
            found.update({(row[0], rank): (name, -score) for rank, (score, name) in enumerate(order[:best], 1)})
    return found


@pytest.mark.parametrize("count,best,pivots,block", [(500, 5, 32, 1 << 16), (300, 3, 4, 7), (4, 5, 3, 100)])
def test_highest_products_match_brute_force(spark, count, best, pivots, block):
    rows, odd = vector_rows(count, 12, 6)
    docs = spark.createDataFrame(rows + odd + [(count + 50, [0.25, -0.5], 1, "x")], SCHEMA).repartition(3)
    rows += [odd[1], (count + 50, [0.25, -0.5], 1, "x")]
    got = top_k_search.highest_products(docs, F.col("vec_id") % 10 == 0, best, pivots=pivots, block_queries=block).collect()
    expected = plain_products(rows, 10, best)
    assert len(got) == len(expected) and {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == expected


def test_distant_groups_are_skipped():
    between = np.array([[0.0, 1000.0], [1000.0, 0.0]])
    near, far = top_k_search.reachable_gaps(between, np.array([5.0, 5.0]), [(0, 1.0), (0, 2.0), (1, 1.0), (1, 3.0)], 2)
    assert near[0, 0] <= 0 and 12 <= far[0, 0] < 13 and near[0, 1] > 980
    near, far = top_k_search.reachable_gaps(between, np.array([5.0, 5.0]), [(0, 1.0)], 2)
    assert (near == 0).all() and np.isinf(far).all()


def plain_runs(words, min_periods=4, min_words=6):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            shorter = any(all(words[j] == words[j + q] for j in range(start, start + length - q)) for q in range(1, period))
            if length >= max(min_words, min_periods * period) and not shorter:
                found.append((start, length, period))
            at += at == start
    return sorted(found)


def repeating_texts(count):
    """Made-up texts of few different words, with passages that repeat."""
    pick = random.Random(2)
    for _ in range(count):
        words = [pick.choice("abc"[:pick.randint(1, 3)]) for _ in range(pick.randint(0, 40))]
        for _ in range(pick.randint(0, 3)):
            passage, at = [pick.choice("abcd") for _ in range(pick.randint(1, 7))], pick.randint(0, len(words))
            words[at:at] = (passage * pick.randint(3, 7))[:pick.randint(1, 40)]
        yield pick.choice(["", " ", "\n"]) + pick.choice([" ", "  ", "\n", " \t"]).join(words) + pick.choice(["", " "])


@pytest.mark.parametrize("block", [1, 300, 1 << 22])
def test_runs_match_brute_force(monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "BLOCK_BYTES", block)
    texts = list(repeating_texts(400))
    for data, offsets in periodic_runs.text_blocks(pa.array(texts), block):
        own, texts = texts[:len(offsets) - 1], texts[len(offsets) - 1:]
        for text, runs, collapsed in zip(own, *(c.to_pylist() for c in periodic_runs._block_runs(data, offsets, 4, 6))):
            words, expected = text.split(), plain_runs(text.split())
            assert [tuple(run.values()) for run in runs] == expected
            repeats = {k for start, length, period in expected for k in range(start + period, start + length)}
            assert collapsed == " ".join(word for k, word in enumerate(words) if k not in repeats)
    assert not texts


def test_runs_of_odd_documents(spark, odd_docs, no_docs):
    got = periodic_runs.periodic_runs(odd_docs).collect()
    assert len(got) == odd_docs.count() and periodic_runs.periodic_runs(no_docs).count() == 0
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in got if r.runs}
    assert found == {7: ([(0, 9_000, 1)], "word")}
    digests = {r.doc_id: r for r in run_digests(odd_docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[0]) == (0, 0, None, None, None, None, empty, empty)
    assert tuple(digests[7])[1:] == (1, 0, 9_000, 1, 9_000_000, hashlib.sha256(b"0,9000,1\n").hexdigest(), hashlib.sha256(b"word").hexdigest())
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(odd_docs, min_periods=3)
