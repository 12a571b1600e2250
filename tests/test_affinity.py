"""Articles that share readers, against brute force."""

from itertools import combinations

import numpy as np
import pytest

from newsdesk.plans import affinity

SCHEMA = "item_id string, user_pseudo_id string"


def plain_related(reads, k):
    readers = {}
    for item, user in reads:
        readers.setdefault(item, set()).add(user)
    found = {item: [] for item in readers}
    for a, b in combinations(sorted(readers), 2):
        both = len(readers[a] & readers[b])
        if both >= 2:
            score = both / len(readers[a] | readers[b])
            found[a].append((-score, -both, b))
            found[b].append((-score, -both, a))
    return {(item, rank, other, -both, -score) for item, rows in found.items() for rank, (score, both, other) in enumerate(sorted(rows)[:k], 1)}


@pytest.mark.parametrize("robots,block", [(0, 500), (1, 500), (2, 7), (3, 40)])
def test_related_articles_match_brute_force(spark, robots, block):
    pick = np.random.default_rng(robots)
    reads = {(f"{item}", f"u{user}") for user in range(60) for item in pick.zipf(1.4, 9) % 90}
    reads |= {(f"{item}", f"robot{k}") for k in range(robots) for item in range(90 - 20 * k)}
    got = affinity.related_articles(spark.createDataFrame(sorted(reads), SCHEMA), 4, block_articles=block)
    assert {tuple(r) for r in got.collect()} == plain_related(reads, 4)


def test_one_reader_of_thousands_of_articles_makes_no_pairs(spark):
    reads = [(f"{item}", "robot") for item in range(6_000)] + [("1", "ann"), ("2", "ann"), ("2", "bob"), ("3", "bob")]
    shared, _ = affinity._shared_readers(spark.createDataFrame(reads, SCHEMA), 500)
    assert {tuple(r) for r in shared.collect()} == {("1", "2", 1), ("2", "3", 1)}
    got = affinity.related_articles(spark.createDataFrame(reads, SCHEMA))
    assert {tuple(r)[:4] for r in got.collect()} == {("1", 1, "2", 2), ("2", 1, "1", 2), ("2", 2, "3", 2), ("3", 1, "2", 2)}


def test_a_heavy_reader_is_spread_over_block_pairs(spark):
    reads = spark.createDataFrame([(f"{item}", user) for item in range(2_000) for user in ("ann", "bob")], SCHEMA)
    shared, _ = affinity._shared_readers(reads, 250)
    assert shared.count() == 2_000 * 1_999 // 2
    assert affinity.related_articles(reads, 1, block_articles=250).where("score = 1 AND common_readers = 2").count() == 2_000
