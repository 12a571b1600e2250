"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.groups import staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes that are linked share a root.

    Each round draws a new order of the nodes by a salted hash and merges every
    node into the first of itself and its neighbours. Links between merged nodes
    remain for the next round, so the graph shrinks by a constant factor in each,
    whatever its shape, and long chains need few rounds.
    """
    live = staged(links.where("a != b").select("a", "b").distinct())
    merges: list[DataFrame] = []
    while not live.isEmpty():
        salt = F.lit(len(merges))

        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(node, salt).alias("place"), F.col(node).alias("node"))

        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(placed("b")), F.first(placed("a")))
        merge = staged(both.groupBy("a").agg(first.getField("node").alias("into")).select(F.col("a").alias("node"), "into"))
        merges.append(merge)
        left, right = merge.toDF("a", "low"), merge.toDF("b", "high")
        live = staged(live.join(left, "a").join(right, "b").where("low != high")
                      .select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    roots = merges[-1].toDF("node", "root")
    for merge in reversed(merges[:-1]):
        roots = (merge.join(roots.toDF("into", "root"), "into", "left")
                 .select("node", F.coalesce("root", "into").alias("root")))
    return roots
