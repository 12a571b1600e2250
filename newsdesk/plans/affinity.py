"""Which articles share their readers.

Articles are compared through their readers, never with each other. Two articles
with at least two readers in common still share one after each gives up a single
reader, if both give up the one who reads most. A robot that opens every article
is given up by all of them and makes no pair at all; the pairs it would have made
are counted from who gave it up. The articles of other heavy readers are cut into
blocks, and each pair of blocks is a join key of its own, so no task gets all
pairs of a reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.text import strip
from newsdesk.operators.classify import ITEM, event_page_type
from newsdesk.plans.readership import with_reader

BLOCK_ARTICLES = 500


def article_readers(views: DataFrame) -> DataFrame:
    """(item_id, user_pseudo_id): who read which article, once each."""
    # The page type is not a filter: a filter would look its parameters up again for every rule.
    return (with_reader(views).groupBy(strip("item_id").alias("item_id"), "user_pseudo_id").agg(F.bool_or(event_page_type() == ITEM).alias("_read"))
            .where("item_id != '' AND _read").drop("_read"))


def _shared_readers(reads: DataFrame, block_articles: int) -> tuple[DataFrame, DataFrame]:
    """(item_a < item_b, shared) for articles with a common reader that not both gave up; and per item its readers and whom it gave up."""
    habits = reads.groupBy("user_pseudo_id").agg(F.count("*").alias("articles"))
    reads = reads.join(habits, "user_pseudo_id")
    heaviest = F.max(F.struct("articles", "user_pseudo_id"))["user_pseudo_id"]
    items = reads.groupBy("item_id").agg(F.count("*").alias("readers"), heaviest.alias("given_up"))
    given_up = items.select("item_id", F.col("given_up").alias("user_pseudo_id"), F.lit(True).alias("is_given_up"))
    blocks = F.ceil(F.col("articles") / block_articles).cast("int")
    marked = (reads.join(given_up, ["item_id", "user_pseudo_id"], "left")
              .select("user_pseudo_id", "item_id", F.coalesce("is_given_up", F.lit(False)).alias("is_given_up"), blocks.alias("blocks"),
                      F.pmod(F.xxhash64("item_id"), blocks).cast("int").alias("block")))

    def side(rows: DataFrame, own: str, other: str, suffix: str) -> DataFrame:
        """Each row once for every block of the same reader that it meets."""
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        return rows.select("user_pseudo_id", F.col("block").alias(own), every.alias(other),
                           F.col("item_id").alias(f"item_{suffix}"), F.col("is_given_up").alias(f"is_given_up_{suffix}"))

    left = side(marked.where("NOT is_given_up"), "block_x", "block_y", "x").drop("is_given_up_x")
    pairs = left.join(side(marked, "block_y", "block_x", "y"), ["user_pseudo_id", "block_x", "block_y"]).where("is_given_up_y OR item_x < item_y")
    shared = (pairs.groupBy(F.least("item_x", "item_y").alias("item_a"), F.greatest("item_x", "item_y").alias("item_b"))
              .agg(F.count("*").alias("shared")))
    return shared, items


def related_articles(reads: DataFrame, k: int = 10, least_common: int = 2, block_articles: int = BLOCK_ARTICLES) -> DataFrame:
    """For each article of ``reads`` (item_id, user_pseudo_id, each pair once), the ``k`` that most share its readers.

    Two articles are related if at least ``least_common`` (two or more) readers
    read both. The score is the share of readers of both among readers of
    either; ties go to more common readers, then to the smaller id.
    """
    if least_common < 2:
        raise ValueError("articles with a single common reader are not looked for")
    shared, items = _shared_readers(reads, block_articles)

    def of(suffix: str) -> DataFrame:
        return items.select(*[F.col(name).alias(f"{name}_{suffix}") for name in items.columns]).withColumnRenamed(f"item_id_{suffix}", f"item_{suffix}")

    common = F.col("shared") + (F.col("given_up_a") == F.col("given_up_b")).cast("long")
    pairs = (shared.join(of("a"), "item_a").join(of("b"), "item_b").withColumn("common_readers", common).where(F.col("common_readers") >= least_common)
             .withColumn("score", F.col("common_readers") / (F.col("readers_a") + F.col("readers_b") - F.col("common_readers"))))

    def seen_from(one: str, other: str) -> Column:
        return F.struct(F.col(one).alias("item_id"), F.col(other).alias("related_item_id"))

    both = pairs.select(F.explode(F.array(seen_from("item_a", "item_b"), seen_from("item_b", "item_a"))).alias("pair"), "common_readers", "score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.desc("common_readers"), "related_item_id")
    return (both.select("pair.*", "common_readers", "score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "related_item_id", "common_readers", "score"))
