"""Attaching roster attributes and splitting co-author bylines.

Roster keys are matched after both sides lose leading and trailing white
space; case matters and a NULL key matches nothing. Repeated roster keys are
kept on purpose: each matching roster row pairs with the fact row, so views
count again while sketches (unioned, not added) stay the same.

The joins carry no hint: Spark broadcasts a roster when its measured size
allows and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions.text import strip

STAFF_COLUMNS = ("author_main_section", "author_daily_goal", "editor_full_name",
                 "editor_main_section", "editor_daily_goal")


def author_attributes(authors: DataFrame) -> DataFrame:
    return authors.select(strip("username").alias("_author_key"),
                          F.col("Main_Section").alias("author_main_section"),
                          F.col("goal").alias("author_daily_goal"))


def editor_attributes(editors: DataFrame) -> DataFrame:
    return editors.select(strip("username").alias("_editor_key"),
                          F.col("full_name").alias("editor_full_name"),
                          F.col("Main_Section").alias("editor_main_section"),
                          F.col("Destination").alias("editor_daily_goal"))


def attach_staff(df: DataFrame, authors: DataFrame, editors: DataFrame, cfg: SiteConfig = DEFAULT,
                 author_col: str = "item_author_provider", editor_col: str = "created_by_username") -> DataFrame:
    """Left-join author and editor attributes by trimmed byline and creator handle."""
    return _joined(df, author_attributes(authors), editor_attributes(editors), author_col, editor_col).drop("_author_key", "_editor_key")


def _joined(df: DataFrame, authors: DataFrame, editors: DataFrame, author_col: str, editor_col: str) -> DataFrame:
    return (df
            .join(authors, strip(author_col) == F.col("_author_key"), "left")
            .join(editors, strip(editor_col) == F.col("_editor_key"), "left"))


def attach_staff_once(df: DataFrame, authors: DataFrame, editors: DataFrame, measure: str,
                      author_col: str = "item_author_provider", editor_col: str = "created_by_username") -> DataFrame:
    """As ``attach_staff``, but roster rows with the same attributes give one row, whose ``measure`` counts each of them.

    Rows of ``df`` that differ in their own columns then never need to be grouped again.
    """
    a, e = (roster.groupBy(*roster.columns).agg(F.count("*").alias(rows)) for roster, rows in
            ((author_attributes(authors), "_author_rows"), (editor_attributes(editors), "_editor_rows")))
    times = F.coalesce("_author_rows", F.lit(1)) * F.coalesce("_editor_rows", F.lit(1))
    return (_joined(df, a, e, author_col, editor_col).withColumn(measure, F.col(measure) * times)
            .drop("_author_key", "_editor_key", "_author_rows", "_editor_rows"))


def editor_multiplicity(editors: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Number of roster rows per trimmed editor handle.

    A left join that selects nothing from the roster only multiplies rows;
    scaling views by this count gives the same result without the rows.
    """
    return (editors.where(F.col("username").isNotNull())
              .groupBy(strip("username").alias("_editor_key"))
              .agg(F.count(F.lit(1)).alias("_editor_rows")))


def split_authors(df: DataFrame, byline: str = "item_author_provider", keep_empty: bool = True) -> DataFrame:
    """One row per co-author: the byline split at every comma, each piece trimmed.

    A NULL byline gives no rows. Empty pieces stay as ``''`` unless
    ``keep_empty`` is false. Every co-author keeps the row's full measures.
    """
    out = (df.withColumn("author_name", F.explode(F.split(F.col(byline), ",", -1)))
           .withColumn("author_name", strip("author_name")))
    return out if keep_empty else out.where(F.col("author_name") != "")
