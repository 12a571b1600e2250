"""Reading sessions delivered once each, as soon as they are over, while events arrive day by day.

A session id is the session's start in epoch seconds, which gives the session's
date in the reporting zone. Its views are on time on that date and the day after, so
a session is over once the stream has brought any event from two days after its date.
That is the watermark: it is raised by every event with a valid date, counted as a
view or not, and sessions leave the state when it passes them.

The stream has to bring the event dates in order. Then the result does not depend on
how it is cut into batches. Views that are not on time go to a table of their own.
Both results are written by Spark's file sink, whose log keeps a batch that is
repeated after a stop from being delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions.dates import REPORTING_OFFSET_MICROS
from newsdesk.functions.params import param_id, param_int
from newsdesk.operators.extract import passes_web_rules, platform_of
from newsdesk.sources import schemas

DAY_SECONDS = 24 * 3600
#: A session of one date is over when an event this much later arrives.
OVER_AFTER = "2 days"

FINISHED_SESSIONS = schemas.columns(
    "platform STRING, user_pseudo_id STRING, ga_session_id BIGINT, session_date DATE, "
    "views BIGINT, items BIGINT, first_timestamp BIGINT, last_timestamp BIGINT")
STRAY_VIEWS = schemas.columns(
    "platform STRING, user_pseudo_id STRING, ga_session_id BIGINT, event_date DATE, item_id STRING, event_timestamp BIGINT")


def _midnight(day: Column) -> Column:
    """The epoch second at which ``day`` begins in the reporting zone."""
    return F.unix_date(day).cast("long") * DAY_SECONDS - REPORTING_OFFSET_MICROS // 1_000_000


def _session_views(events: DataFrame, cfg: SiteConfig) -> DataFrame:
    """All events with a valid date; ``in_session`` tells the counted views of a known reader and session."""
    known = F.col("platform").isNotNull() & passes_web_rules(cfg) & (F.col("user_pseudo_id") != "") & F.col("ga_session_id").isNotNull()
    return (events.where("event_day IS NOT NULL")
            .withColumns({"platform": platform_of(cfg), "ga_session_id": param_int("ga_session_id"), "item_id": param_id("item_id")})
            .select("platform", "user_pseudo_id", "ga_session_id", F.col("event_day").alias("event_date"), "item_id", "event_timestamp",
                    F.coalesce(known, F.lit(False)).alias("in_session")))


def _on_time() -> Column:
    """Whether a view's event date is its session's date or the day after."""
    start, day = F.col("ga_session_id"), F.col("event_date")
    return (start >= _midnight(F.date_sub(day, 1))) & (start < _midnight(F.date_add(day, 1)))


def stray_views(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Views whose event date does not fit their session's start; ``STRAY_VIEWS``."""
    return _session_views(events, cfg).where(F.col("in_session") & ~_on_time()).select(*STRAY_VIEWS.fieldNames())


def finished_sessions(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """One row per session that is over, for append mode; ``FINISHED_SESSIONS``.

    Views are first counted per item and then per session, so the state holds
    small rows and no list of items, however long a session is.
    """
    rows = _session_views(events, cfg)
    day = F.col("event_date")
    session_date = F.when(F.col("ga_session_id") >= _midnight(day), day).otherwise(F.date_sub(day, 1))
    names = ["platform", "user_pseudo_id", "ga_session_id", "item_id", "event_timestamp"]
    # Every event tells the time, and a view on time also counts at its session's date.
    clock = F.struct(day.alias("day"), *[F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in names])
    view = F.when(F.col("in_session") & _on_time(), F.struct(session_date.alias("day"), *names))
    timed = (rows.select(F.explode(F.array_compact(F.array(clock, view))).alias("_row")).select("_row.*")
             .withColumn("day", F.timestamp_seconds(F.unix_date("day").cast("long") * DAY_SECONDS))
             .withWatermark("day", OVER_AFTER))
    session = ["day", "platform", "user_pseudo_id", "ga_session_id"]
    per_item = timed.groupBy(*session, "item_id").agg(
        F.count("ga_session_id").alias("views"), F.min("event_timestamp").alias("first_timestamp"), F.max("event_timestamp").alias("last_timestamp"))
    # A filter on the count stays above the watermark, which the events without a view must reach.
    whole = per_item.where("views > 0").groupBy(*session).agg(
        F.sum("views").alias("views"), F.count("item_id").alias("items"),
        F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"))
    date = F.date_from_unix_date(F.expr(f"CAST(unix_seconds(day) DIV {DAY_SECONDS} AS INT)"))
    return whole.withColumn("session_date", date).select(*FINISHED_SESSIONS.fieldNames())


def deliver(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Append what the arrived events add to ``folder``, and stop."""
    query = (rows.writeStream.outputMode("append").format("parquet").option("path", folder)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
