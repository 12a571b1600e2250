"""Shared steps for operators that group rows: staged tables, and joining groups back to rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.sources.tables import shared_root

HOT_SHARE = 1_000


def staged(df: DataFrame) -> DataFrame:
    """``df``, written once as Parquet under the session's shared folder and read back.

    Later steps then read stored rows: a lost executor costs only its own
    tasks, and nothing upstream runs twice. The files stay until the shared
    folder is cleaned, since the returned DataFrame reads them lazily.
    """
    path = f"{shared_root(df.sparkSession)}/llm-staging/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Add the columns of ``groups`` (one row per ``key``) to the ``rows`` of each group.

    ``size`` is the column of ``groups`` with a group's number of rows. A group
    with more than one in ``HOT_SHARE`` of all rows is hot; there are fewer than
    ``HOT_SHARE`` such groups, so these are broadcast. All other groups are
    joined by key, while rows of hot groups, already answered, are dealt out by
    their ``spread`` column. ``key`` must not be null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = F.struct(*[c for c in groups.columns if c != key])
    is_hot = F.col(size) * HOT_SHARE > total
    hot = groups.where(is_hot).select(F.col(key).alias("_hot_key"), values.alias("_hot"))
    rest = groups.where(~is_hot).select(F.col(key).alias("_key"), F.lit(0).alias("_deal"), values.alias("_rest"))
    dealt = (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
             .withColumn("_salt", F.when(F.col("_hot_key").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20)).cast("int"))))
    joined = dealt.join(rest, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_deal")), "left")
    return (joined.withColumn("_group", F.coalesce("_hot", "_rest"))
            .select(*rows.columns, *[F.col("_group")[c].alias(c) for c in groups.columns if c != key]))


def keep_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``chosen`` (doc_id, mark), with all their columns.

    ``mark`` is ``text_mark`` of the text, so an id that stands for several texts
    is no problem. Rows that repeat both id and text count as one document.
    """
    keys = chosen.select(F.col("doc_id").alias("_chosen_id"), F.col("mark").alias("_chosen_mark"))
    marked = docs.withColumn("_mark", text_mark())
    return (marked.join(keys, F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_mark") == F.col("_chosen_mark")), "left_semi")
            .dropDuplicates(["doc_id", "_mark"]).drop("_mark"))


def text_mark() -> Column:
    """A 64-bit hash that tells apart texts under one doc_id."""
    return F.xxhash64(F.col("text").cast("string"))
