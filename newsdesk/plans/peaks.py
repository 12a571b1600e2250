"""Days on which a section's views leave the range of the same weekday before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 8
WIDE = 5


def _median(values: Column, count: int) -> Column:
    """The mean of the middle one or two of ``count`` values."""
    ordered = F.array_sort(values)
    return (ordered[(count - 1) // 2] + ordered[count // 2]) / 2


def unusual_days(mart: DataFrame, last: dt.date, weeks: int = WEEKS, wide: int = WIDE) -> DataFrame:
    """Each section's views per day through ``last``, judged by the same weekday of the ``weeks`` weeks before.

    Dates without rows have no views and are judged too. A day is ``high`` or
    ``low`` when it is more than ``wide`` times the usual spread away from the
    usual number; both are medians, so a single peak does not move them.
    """
    daily = mart.groupBy("vertical_name", "event_date").agg(F.sum("total_views").alias("views"))
    # At most one entry a day, so a section's whole history is a small map.
    history = daily.groupBy("vertical_name").agg(F.map_from_entries(F.collect_list(F.struct("event_date", "views"))).alias("history"),
                                                 F.date_add(F.min("event_date"), 7 * weeks).alias("first"))
    days = history.where(F.col("first") <= F.lit(last)).withColumn("event_date", F.explode(F.sequence("first", F.lit(last))))

    def views_on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("history", day), F.lit(0))

    compared = days.withColumn("before", F.array(*[views_on(F.date_sub("event_date", 7 * week)) for week in range(1, weeks + 1)]))
    usual = compared.select("vertical_name", "event_date", views_on(F.col("event_date")).alias("views"), "before",
                            _median(F.col("before"), weeks).alias("expected_views"))
    spread = _median(F.transform("before", lambda views: F.abs(views - F.col("expected_views"))), weeks)
    away, limit = F.col("views") - F.col("expected_views"), wide * F.greatest(F.col("spread"), F.lit(1.0))
    return (usual.withColumn("spread", spread)
            .withColumn("verdict", F.when(away > limit, "high").when(-away > limit, "low").otherwise("usual"))
            .select("vertical_name", "event_date", "views", "expected_views", "spread", "verdict"))
