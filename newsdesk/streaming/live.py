"""Running counts kept up to date while raw event files arrive.

The export folder is read as a file stream with the explicit event schema;
each new file is processed once, and progress plus aggregation state live in
the query's checkpoint folder, so a stopped stream resumes without losing or
double counting events.

No event is dropped however late it is: the aggregations carry no watermark,
so their state holds one row per key for as long as the stream lives. Each
micro-batch emits the keys it changed (update mode) with their absolute
values, and ``foreachBatch`` merges them into a result table partitioned by
date: the touched dates are rewritten with the changed keys replaced. The
merge writes absolute values, so replaying a batch after a failure gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions import sketches
from newsdesk.operators import classify
from newsdesk.operators.extract import content_views, video_plays
from newsdesk.sources import schemas
from newsdesk.sources.raw_events import event_day
from newsdesk.sources.tables import TableStore


def read_event_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw event files arriving at ``path`` as a stream (explicit schema, no inference).

    ``path`` is a folder, or a pattern that matches files, folders of part files, or both.
    """
    reader = spark.readStream.schema(schemas.RAW_EVENTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).withColumn("event_day", event_day())


def view_counts(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Views per (event_date, platform, page_type, item_id), page types decided per event.

    The web campaign rule uses the event's own tag, since a stream has no
    window dictionary.
    """
    return (content_views(events, cfg).withColumn("page_type", classify.event_page_type(cfg))
            .groupBy("event_date", "platform", "page_type", "item_id")
            .agg(F.count(F.lit(1)).alias("views")))


def play_counts(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Plays and ads per (event_date, item_id); ads is 0 when no play reports them."""
    return (video_plays(events, cfg)
            .groupBy("event_date", "item_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("TotalAds"), F.lit(0)).alias("ads")))


def daily_users(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Views and a distinct-user estimate per (event_date, platform); the sketch is the state."""
    return (content_views(events, cfg)
            .groupBy("event_date", "platform")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(sketches.user_sketch("user_pseudo_id")).alias("unique_users")))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_into(store: TableStore, table: str, keys, changed: DataFrame) -> None:
    """Replace the rows of ``keys`` found in ``changed``, rewriting only the touched dates."""
    changed = changed.checkpoint(eager=True)
    dates = [r[0] for r in changed.select("event_date").distinct().collect()]
    if not dates:
        return
    known = [d for d in dates if d is not None]
    touched = F.col("event_date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        touched = touched | F.col("event_date").isNull()
    current = store.read(table).where(touched)
    keep = current.join(changed.select(*keys), _null_safe_keys(current, changed, keys), "left_anti")
    merged = keep.unionByName(changed.select(*current.columns)).checkpoint(eager=True)
    store.overwrite_partitions(table, merged)


def run_to_table(counts: DataFrame, store: TableStore, table: str, schema: T.StructType, keys,
                 checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start the stream that keeps ``table`` updated per key.

    With ``available_now`` the stream processes every file present and stops
    (the call waits for it); otherwise it keeps running on the given trigger
    and the started query is returned.
    """
    store.ensure(table, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into(store, table, keys, batch)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return store.read(table)
    return writer.trigger(processingTime=processing_time or "1 minute").start()


VIEW_COUNTS = schemas.columns("event_date DATE, platform STRING, page_type STRING, item_id STRING, views BIGINT")
PLAY_COUNTS = schemas.columns("event_date DATE, item_id STRING, plays BIGINT, ads BIGINT")
DAILY_USERS = schemas.columns("event_date DATE, platform STRING, views BIGINT, unique_users BIGINT")
