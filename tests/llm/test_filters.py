"""Quality rules, quality classifier and URL filter."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import quality_classifier, quality_rules, url_filter
from newsdesk.llm.ngrams import char_ngrams, words_and_pairs
from newsdesk.llm.queries import quality_labels, quality_scores, rule_verdicts


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_rule_counts_match_a_plain_version(spark, data_root, odd_docs):
    neutral = np.zeros(quality_rules.BUCKETS, np.float32)
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/odd/documents.parquet")):
        rows = docs.select("text", quality_rules.judge(F.col("text"), neutral).alias("r")).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert tuple(row.r)[:6] == plain_counts(row.text)
            assert row.r.kept == (not row.r.base_failed)


def test_rules_and_classifier_agree_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert len(scored) > 80 and np.mean([r.predicted == r.quality for r in scored]) >= 0.97
    judged = rule_verdicts(spark, sf001).join(labels, "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) >= 0.97


def test_held_out_labels_are_never_learnt(spark, sf001):
    learnt = {r.doc_id for r in quality_labels(spark, sf001).collect()}
    held = {r.doc_id for r in quality_scores(spark, sf001).where("held_out").select("doc_id").collect()}
    assert learnt and held and not learnt & held


def test_models_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (7, None)], "doc_id long, label int")
    for docs, marks in ((odd_docs, labels), (odd_docs, labels.limit(0)), (no_docs, labels)):
        model = quality_classifier.fit(docs, marks)
        scores = [r.score for r in odd_docs.select(model.score(F.col("text")).alias("score")).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        ratio = quality_rules.corpus_ratio(docs, marks)
        assert np.isfinite(ratio).all()
    assert no_docs.select(quality_rules.judge(F.col("text"), ratio)).count() == 0


def test_ratio_counts_every_trusted_document(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('w', id % 7, ' tail') AS text")
    trusted = docs.where("doc_id % 7 < 3").selectExpr("doc_id").union(docs.where("doc_id >= 7000").select("doc_id"))
    listed = docs.where("doc_id % 7 < 3 OR doc_id >= 7000")
    corpus, target = (quality_rules.bucket_counts(d) for d in (docs, listed))
    pseudo = quality_rules.PSEUDO_COUNT
    expected = np.log((target + pseudo) / (corpus * target.sum() / corpus.sum() + pseudo))
    one = char_ngrams(np.frombuffer(b"ail", np.uint8), np.array([0, 3]), 3, quality_rules.BUCKETS)[1][0]
    assert target[one] == listed.count() > 50_000
    assert np.allclose(quality_rules.corpus_ratio(docs, trusted), expected, atol=1e-6)


def test_features_stay_inside_their_text():
    data, offsets = np.frombuffer(b"ab cdab", np.uint8), np.array([0, 5, 5, 7])
    assert char_ngrams(data, offsets, 3, 1 << 16)[0].tolist() == [0, 0, 0]
    owner, bucket = words_and_pairs(data, offsets, 1 << 16)
    assert owner.tolist() == [0, 0, 2, 0] and bucket[0] == bucket[2]
    twice = [words_and_pairs(np.frombuffer(t, np.uint8), np.array([0, len(t)]), 1 << 16)[1][-1] for t in (b"go go", b"ha ha")]
    assert twice[0] == twice[1]


URLS = [
    ("http://WWW.Example.ORG/en/2?x#y", "www.example.org", "/en/2", "org/", "allow"),
    ("http://a.example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("https://shop.com/de/", "shop.com", "/de/", "com/de/", "block"),
    ("https://shop.com/de", "shop.com", "/de", None, "allow"),
    ("https://org", "org", "", None, "allow"),
    ("http://bad.net/page/?utm=1", "bad.net", "/page/", None, "block"),
    ("http://www.bad.net/page#top", "www.bad.net", "/page", None, "block"),
    ("http://bad.net/page/2", "bad.net", "/page/2", None, "allow"),
    ("a://b.fr/x://y", "b.fr", "/x://y", None, "allow"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_urls_are_parsed_ruled_and_looked_up(spark):
    pages = spark.createDataFrame([(k, u[0], "x") for k, u in enumerate(URLS)] + [(None, URLS[7][0], "x")], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("https://BAD.net/page",), ("http://bad.net/page/",), (None,), ("nothing",)], "url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {k: u[1:] for k, u in enumerate(URLS)} | {None: URLS[7][1:]}
    assert url_filter.filter_urls(pages.limit(0), listed).count() == 0
    none = url_filter.filter_urls(pages, listed.limit(0)).collect()
    assert {r.verdict for r in none if r.rule is None} == {"allow"} and len(none) == pages.count()


@pytest.mark.parametrize("size", [1, 40, 5_000])
def test_bloom_filter_misses_nothing_and_passes_little_else(spark, size):
    keys = spark.range(size).selectExpr("concat('site.net/', id) AS key")
    words, blocks = url_filter.bloom_filter(keys, "key")
    probes = spark.range(2 * size).selectExpr("id", "concat('site.net/', id) AS key")
    bits = url_filter._bits(F.col("key"))
    hit = F.get(words.scalar(), url_filter._block(F.col("key"), blocks)).bitwiseAND(bits) == bits
    passed = [r.id for r in probes.where(hit).collect()]
    assert sum(i < size for i in passed) == size
    assert sum(i >= size for i in passed) <= max(2, size // 10)
