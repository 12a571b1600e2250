"""Exact and near deduplication against brute force."""

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from newsdesk.llm import chunk_dedup, simhash_dedup
from newsdesk.llm.components import components


def solid(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def test_equal_texts_match_brute_force(spark, data_root, odd_docs):
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/odd/documents.parquet")):
        groups = defaultdict(list)
        for row in docs.collect():
            groups[solid(row.text)].append((row.doc_id is None, -len(row.text or ""), row.doc_id or 0, row.doc_id))
        expected = sorted(((doc_id, min(rows)[3], len(rows)) for rows in groups.values() for *_, doc_id in rows), key=str)
        got = chunk_dedup.equal_texts(docs).collect()
        if docs is odd_docs:
            assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
        assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == expected


def test_a_weak_identifier_is_noticed_and_replaced(spark):
    docs = spark.createDataFrame([(1, "aaaa"), (2, "bbbb"), (3, "a aaa")], "doc_id long, text string")

    def weak(chunk, attempt):
        return b"same" if attempt == 0 else chunk_dedup.blake(chunk, attempt)

    assert {(r.doc_id, r.keep_id) for r in chunk_dedup.equal_texts(docs, weak).collect()} == {(1, 3), (3, 3), (2, 2)}


def test_chunks_rebuild_the_text_and_follow_its_content():
    text = np.random.default_rng(1).integers(97, 123, 300_000).astype(np.uint8).tobytes()
    chunks = chunk_dedup.cut(text)
    assert b"".join(chunks) == text and len(chunks) > 30
    assert len(set(chunks) & set(chunk_dedup.cut(b"new start" + text))) >= len(chunks) - 2
    assert b"".join(chunk_dedup.cut(b"x" * 200_000)) == b"x" * 200_000 and chunk_dedup.cut(b"") == []


def test_dropping_copies_keeps_one_row_and_all_columns(odd_docs, no_docs):
    for drop in (chunk_dedup.drop_copies, simhash_dedup.drop_near_copies):
        kept = drop(odd_docs)
        assert kept.columns == odd_docs.columns and drop(no_docs).count() == 0
        texts = [solid(r.text) for r in kept.collect()]
        assert len(texts) == len(set(texts))
    assert {solid(r.text) for r in chunk_dedup.drop_copies(odd_docs).collect()} == {solid(r.text) for r in odd_docs.collect()}


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """{fingerprint: smallest id of its component}, by comparing all pairs."""
    values = sorted({p for _, p in prints})
    array = np.array(values, np.uint64)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for other in array[np.bitwise_count(array ^ np.uint64(v)) <= 2].tolist():
            root[find(other)] = find(v)
    best = {}
    for doc_id, p in prints:
        if doc_id is not None:
            best[find(p)] = min(doc_id, best.get(find(p), doc_id))
    return {v: best.get(find(v)) for v in values}


def test_near_duplicates_match_brute_force(spark, data_root, odd_docs):
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/odd/documents.parquet")):
        prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
        component = smallest_reachable(prints)
        got = simhash_dedup.near_duplicates(docs).collect()
        assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == sorted(
            ((i, f"{p:016x}", component[p]) for i, p in prints), key=str)


def test_every_pair_within_two_bits_shares_a_key():
    random = np.random.default_rng(3)
    for _ in range(300):
        a = int(random.integers(0, 2**63)) * 2 + int(random.integers(0, 2))
        b = a
        for bit in random.choice(64, random.integers(0, 3), replace=False).tolist():
            b ^= 1 << bit
        filed = set(simhash_dedup.join_keys(np.array([a], np.uint64), True)[1].tolist())
        looking = set(simhash_dedup.join_keys(np.array([b], np.uint64), False)[1].tolist())
        assert filed & looking


@pytest.mark.parametrize("links", [[], [(1, 1)], [(k, k + 1) for k in range(300)], [(0, k) for k in range(1, 200)] + [(500, 501), (501, 500)]])
def test_components_of_chains_and_stars(spark, links):
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    own = {node for link in links if link[0] != link[1] for node in link}
    assert set(roots) == own and all(roots[a] == roots[b] for a, b in links if a != b)
    assert len(set(roots.values())) == (0 if not own else 1 + (500 in own))
