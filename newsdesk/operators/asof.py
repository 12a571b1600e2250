"""Joining each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 3600 * 1_000_000


def with_latest(rows: DataFrame, facts: DataFrame, key: str, time: str, fact: str, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """``rows`` with the struct column ``fact``: the latest of ``facts`` with the same key and a time not after the row's.

    Both tables have ``key`` and ``time`` (a number), neither of them null.
    ``facts`` holds its values in the struct ``fact``; it is NULL for rows
    without an earlier fact. Facts at the same time are ranked by the struct.

    A key's history is cut into slices of time. One window finds the latest fact
    within each slice, another one hands the last fact of each slice on to the
    later ones. A key that holds many rows is therefore spread over its slices.
    """
    names = rows.columns
    cut = F.floor(F.col(time) / slice_micros).alias("_slice")
    value = F.struct(F.col(time).alias("at"), F.col(fact).alias("fact"))
    facts = facts.select(key, time, cut, value.alias("_value"))
    rows = rows.select(F.struct(*names).alias("_row"), key, time, cut)
    last = (facts.groupBy(key, "_slice").agg(F.max("_value").alias("_last"))
            .unionByName(rows.select(key, "_slice").distinct().withColumn("_last", F.lit(None)))
            .groupBy(key, "_slice").agg(F.max("_last").alias("_last")))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select(key, "_slice", F.max("_last").over(earlier).alias("_earlier")).where("_earlier IS NOT NULL")
    both = rows.unionByName(facts, allowMissingColumns=True)
    until_now = Window.partitionBy(key, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_now", F.max("_value").over(until_now)).where("_row IS NOT NULL")
    return (found.join(handed_on, [key, "_slice"], "left")
            .select("_row.*", F.coalesce("_now", "_earlier")["fact"].alias(fact)))
