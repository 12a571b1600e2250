"""Per-item metadata picked from the item's latest (or earliest) event.

Each attribute is picked on its own: the value on the row with the greatest
timestamp, where a NULL there stays NULL. Ties on the timestamp prefer a
non-NULL value and then the greatest value in binary order (the least for
earliest picks). The pick is written as ``max``/``min`` over a struct whose
leading fields are the ordering, which is deterministic and associative, so
it can be computed in parts (per partition, per day, per run window) and
combined without looking at events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attributes of the item dictionary taken at the latest event, and the one
# taken at the earliest.
LATEST_ATTRS = ("item_title", "item_author", "content_provider", "CategoryName",
                "created_by_username", "tohash", "vertical_name")
EARLIEST_ATTR = "item_publication_date"
VIDEO_ATTRS = ("item_title", "item_author_provider")


def latest_key(order: Column | str, value: Column | str) -> Column:
    """Sortable struct for a latest pick: order, then non-NULL first, then the greatest value."""
    o = F.col(order) if isinstance(order, str) else order
    v = F.col(value) if isinstance(value, str) else value
    return F.struct(o.alias("o"), v.isNotNull().alias("n"), v.alias("v"))


def earliest_key(order: Column | str, value: Column | str) -> Column:
    """Sortable struct for an earliest pick: order, then non-NULL first, then the least value."""
    o = F.col(order) if isinstance(order, str) else order
    v = F.col(value) if isinstance(value, str) else value
    return F.struct(o.alias("o"), v.isNull().alias("n"), v.alias("v"))


def item_dictionary(web_views: DataFrame) -> DataFrame:
    """One metadata row per item from counted web page views (one window)."""
    aggs = [F.max(latest_key("event_timestamp", a)).getField("v").alias(a) for a in LATEST_ATTRS]
    aggs.append(F.min(earliest_key("event_timestamp", EARLIEST_ATTR)).getField("v").alias(EARLIEST_ATTR))
    return (web_views.where(F.col("item_id").isNotNull())
            .groupBy("item_id").agg(*aggs)
            .select("item_id", "item_title", "item_author", "content_provider", "CategoryName",
                    "created_by_username", "tohash", "vertical_name", "item_publication_date"))


def video_dictionary(plays: DataFrame) -> DataFrame:
    """Title and author (else provider) per video item, from the item's latest event date."""
    author = F.coalesce("item_author", "content_provider")
    return (plays.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.max(latest_key("event_date", "item_title")).getField("v").alias("item_title"),
                 F.max(latest_key("event_date", author)).getField("v").alias("item_author_provider")))
