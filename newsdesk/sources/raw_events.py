"""Reading the raw event export.

The export is Parquet with the nested schema in ``schemas.RAW_EVENTS``; it is
always read with that explicit schema, never inferred. A window scan filters
the ``event_date`` text with literal bounds first, which Parquet can use to
skip row groups (and which prunes partitions of a landed copy), and then
checks the parsed date exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.dates import shard_suffix
from newsdesk.sources import schemas


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw export at ``path`` (a file or a folder of Parquet files)."""
    return spark.read.schema(schemas.RAW_EVENTS).parquet(path)


def event_day(col: Column | str = "event_date") -> Column:
    """The ``yyyyMMdd`` event date as a DATE; NULL unless it is eight digits forming a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def window_events(events: DataFrame, start: dt.date, end: dt.date,
                  properties: tuple[str, ...] | None = None,
                  event_names: tuple[str, ...] | None = None) -> DataFrame:
    """Events whose event date lies in ``[start, end]``, both ends inclusive."""
    lo, hi = shard_suffix(start), shard_suffix(end)
    cond = F.col("event_date").between(lo, hi)
    if properties is not None:
        cond = cond & F.col("property").isin(*properties)
    if event_names is not None:
        cond = cond & F.col("event_name").isin(*event_names)
    if "event_day" in events.columns:
        # A landed copy is partitioned by event_day: filtering it prunes partitions.
        return events.where(cond & F.col("event_day").between(F.lit(start), F.lit(end)))
    return (events.where(cond)
            .withColumn("event_day", event_day())
            .where(F.col("event_day").between(F.lit(start), F.lit(end))))
