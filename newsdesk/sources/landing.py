"""Landing the raw export as a partitioned table, with bad rows quarantined.

Rows whose property is NULL or whose ``event_date`` is not eight digits
forming a real date cannot be placed in a partition; they go to a quarantine
table with the reason. Everything else lands unchanged (nesting, parameter
order and text kept), partitioned by ``property`` and ``event_day``, and
repeated rows are kept since nothing downstream deduplicates events.

Landing is incremental. A file table holds, per landed file, property and day,
the number of rows and a sum of row hashes. Two narrow columns tell which days a
new file holds. Partitions that are not stored yet are landed in one pass over the
new files, which also keeps each row's hash and file beside it; their sums are
then read from those two columns. An export in time order holds each day in few
places, so the tasks that read a day write it, without a shuffle; where files hold a little
of many days, such as late rows, only the rows of those days are brought together first. Only rows of partitions that are already stored
are hashed first, and such a partition is written again only if its sums over all
files differ from the landed ones. Rewriting the same events into other files
costs nothing but the hashing. A store holds one export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.functions.dates import shard_suffix
from newsdesk.sources import schemas
from newsdesk.sources.raw_events import event_day, read_raw_events
from newsdesk.sources.tables import IN_PLACE_BYTES, TableStore, setting

LANDED = "raw_events"
QUARANTINE = "raw_events_quarantine"
QUARANTINE_SCHEMA = T.StructType(list(schemas.RAW_EVENTS.fields) + [T.StructField("reason", T.StringType())])
#: What a landed row keeps beside the event: its file and its hash.
ORIGIN = schemas.columns("source_file STRING, row_hash BIGINT")
FILES = "landed_files"
FILE_KEYS = ["path", "modified", "size"]
#: New days are written by the tasks that read them if a day lies in this few file blocks
#: on average. Else this holds for the files whose blocks have this many rows of a day on average,
#: and for the days of which the other files' blocks have as many:
#: from there on, a stored file of their own costs less than moving them.
FEW_BLOCKS = 4
ROWS_A_FILE = 500
FILES_SCHEMA = T.StructType(
    list(schemas.columns("path STRING, modified TIMESTAMP, size BIGINT, property STRING, event_day DATE, row_count BIGINT"))
    + [T.StructField("digest", T.DecimalType(38, 0))])


def rejection_reason() -> F.Column:
    day = event_day()
    return (F.when(F.col("property").isNull(), F.lit("property is NULL"))
            .when(F.col("event_date").isNull(), F.lit("event_date is NULL"))
            .when(day.isNull(), F.lit("event_date is not a yyyyMMdd calendar date")))


def _file_columns() -> list[F.Column]:
    return [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_size").alias("size")]


def _row_hash() -> F.Column:
    return F.xxhash64(*schemas.RAW_EVENTS.fieldNames())


def _contents(rows: DataFrame) -> DataFrame:
    """Row count and summed row hashes (``row_hash``) per file, property and day: the other columns of ``rows``."""
    return (rows.groupBy(*[column for column in rows.columns if column != "row_hash"])
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col("row_hash").cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")))


def _pieces(arrived: DataFrame) -> DataFrame:
    """The rows of each property and day in each block of each file (``path``)."""
    return (arrived.select("property", event_day().alias("event_day"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
            .groupBy("property", "event_day", "path", "start").agg(F.count("*").alias("rows")))


def _scattered_files(pieces: DataFrame, partitions: int) -> set[str]:
    """The files with rows to be brought together by day, since writing them where they are read would leave many small files."""
    if pieces.count() <= FEW_BLOCKS * partitions:
        return set()
    files = pieces.groupBy("path").agg(F.count("*").alias("pieces"), F.sum("rows").alias("rows"))
    return {r[0] for r in files.where(F.col("rows") < ROWS_A_FILE * F.col("pieces")).select("path").collect()}


def _dense_partitions(pieces: DataFrame) -> set[tuple[str, dt.date]]:
    """The properties and days that the files of ``pieces`` hold in few places, for all that those files hold a little of many others."""
    days = pieces.groupBy("property", "event_day").agg(F.count("*").alias("pieces"), F.sum("rows").alias("rows"))
    return {tuple(r) for r in days.where(F.col("rows") >= ROWS_A_FILE * F.col("pieces")).select("property", "event_day").collect()}


def _in(partitions: list[tuple[str | None, dt.date | None]]) -> F.Column:
    """Whether a row's event date and property name one of the partitions; a missing one stands for all bad rows."""
    found = F.lit(False)
    for prop in sorted({prop for prop, day in partitions if prop is not None and day is not None}):
        found = found | ((F.col("property") == prop) & F.col("event_date").isin([shard_suffix(day) for own, day in partitions if own == prop and day is not None]))
    if any(prop is None or day is None for prop, day in partitions):
        found = found | rejection_reason().isNotNull()
    return F.coalesce(found, F.lit(False))


def _differences(before: DataFrame, after: DataFrame) -> list[tuple[str | None, dt.date | None, int]]:
    """(property, day, rows now) of every partition whose events are not the same in both states."""
    signed = (after.select("property", "event_day", "row_count", "digest", F.col("row_count").alias("now"))
              .unionByName(before.select("property", "event_day", (-F.col("row_count")).alias("row_count"),
                                         (-F.col("digest")).alias("digest"), F.lit(0).cast("long").alias("now"))))
    sums = signed.groupBy("property", "event_day").agg(
        F.sum("row_count").alias("rows"), F.sum("digest").alias("digest"), F.sum("now").alias("now"))
    return [tuple(r) for r in sums.where("rows != 0 OR digest != 0").select("property", "event_day", "now").collect()]


def landed_events(store: TableStore) -> DataFrame:
    """The landed events, as they came and with their ``event_day``."""
    return store.read(LANDED).select(*schemas.LANDED_EVENTS.fieldNames())


def land_raw_events(spark: SparkSession, source_path: str, store: TableStore,
                    before_write: Callable[[dt.date], None] | None = None) -> DataFrame:
    """Bring the landed copy of the export at ``source_path`` up to date; returns the landed events.

    ``before_write`` is told the first day that is about to change. The file
    table is written last, so landing again after a stop repeats what was left.
    """
    store.ensure(LANDED, T.StructType(schemas.LANDED_EVENTS.fields + ORIGIN.fields), partition_by=("property", "event_day"))
    store.ensure(QUARANTINE, QUARANTINE_SCHEMA, partition_by=())
    store.ensure(FILES, FILES_SCHEMA, partition_by=())
    known = store.read(FILES)
    found = spark.read.format("binaryFile").load(source_path).select(F.col("path").alias("location"), *_file_columns())
    new = {path: location for path, location in found.join(known, FILE_KEYS, "left_anti").select("path", "location").collect()}
    if not new and known.join(found, FILE_KEYS, "left_anti").isEmpty():
        return landed_events(store)
    contents, fresh = known.join(found, FILE_KEYS, "left_semi"), []
    if new:
        arrived = spark.read.schema(schemas.RAW_EVENTS).parquet(*new.values())
        stored = {tuple(r) for r in known.select("property", "event_day").distinct().collect()}
        with setting(spark, "spark.sql.files.maxPartitionBytes", str(IN_PLACE_BYTES)):
            pieces = _pieces(arrived).checkpoint()
        held = [tuple(r) for r in pieces.select("property", "event_day").distinct().collect()]
        fresh = [part for part in held if None not in part and part not in stored]
        again = [part for part in held if part not in fresh]
        if again:
            contents = contents.unionByName(_contents(arrived.where(_in(again)).select(
                *_file_columns(), "property", event_day().alias("event_day"), _row_hash().alias("row_hash"))))
    contents = contents.checkpoint()
    changed = _differences(known, contents)
    rewritten = [(prop, day) for prop, day, _ in changed if prop is not None and day is not None]
    if fresh or rewritten:
        if before_write:
            before_write(min(day for _, day in fresh + rewritten))
        sources = []
        if fresh:
            own = pieces.where("property IS NOT NULL AND event_day IS NOT NULL").join(known, ["property", "event_day"], "left_anti")
            apart = _scattered_files(own, len(fresh))
            dense = _dense_partitions(own.where(F.col("path").isin(sorted(apart)))) if apart else set()
            for files, partitions, together in ((new.keys() - apart, fresh, True), (apart, [part for part in fresh if part in dense], True),
                                                (apart, [part for part in fresh if part not in dense], False)):
                if files and partitions:
                    sources.append((spark.read.schema(schemas.RAW_EVENTS).parquet(*[new[path] for path in sorted(files)]), partitions, together))
        if rewritten:
            sources.append((read_raw_events(spark, source_path), rewritten, False))
        in_place = any(together for _, _, together in sources)
        rows = []
        for source, partitions, together in sources:
            part = source.where(_in(partitions)).select(*schemas.RAW_EVENTS.fieldNames(), event_day().alias("event_day"),
                                                        F.col("_metadata.file_path").alias("source_file"), _row_hash().alias("row_hash"))
            rows.append(part.hint("rebalance", "property", "event_day") if in_place and not together else part)
        with setting(spark, "spark.sql.files.maxPartitionBytes", str(IN_PLACE_BYTES)):
            store.overwrite_partitions(LANDED, reduce(DataFrame.unionByName, rows), in_place)
        store.clear_partitions(LANDED, [{"property": prop, "event_day": day} for prop, day, left in changed
                                        if prop is not None and day is not None and not left])
    if any(prop is None or day is None for prop, day, _ in changed):
        raw = read_raw_events(spark, source_path)
        store.overwrite(QUARANTINE, raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()))
    if fresh:
        kept = store.read(LANDED).where(_in(fresh) & F.col("event_day").isin(sorted({day for _, day in fresh})))
        sums = _contents(kept.select("source_file", "property", "event_day", "row_hash")).join(found.drop("location"), F.col("source_file") == F.col("path"))
        contents = contents.unionByName(sums.select(*contents.columns))
    store.overwrite(FILES, contents.checkpoint())
    return landed_events(store)


def inactive_readers(events: DataFrame, since: dt.date) -> DataFrame:
    """Readers (non-empty ``user_pseudo_id``) without an event on or after ``since``, on any property."""
    return (events.where("user_pseudo_id != ''").groupBy("user_pseudo_id").agg(F.max("event_day").alias("_last"))
            .where(F.col("_last") < F.lit(since)).select("user_pseudo_id"))


def without_readers(rows: DataFrame, readers: DataFrame) -> DataFrame:
    """The rows of everybody else, and those without a reader."""
    return rows.join(readers, "user_pseudo_id", "left_anti").select(*rows.columns)


def _stored_in(partitions: list[tuple[str, dt.date]]) -> F.Column:
    """Whether a landed row is stored in one of the partitions, told by partition columns alone."""
    found = F.lit(False)
    for prop in sorted({prop for prop, _ in partitions}):
        found = found | ((F.col("property") == prop) & F.col("event_day").isin([day for own, day in partitions if own == prop]))
    return found


def rows_to_keep(store: TableStore, readers: DataFrame) -> tuple[list[tuple[str, dt.date]], DataFrame]:
    """The partitions with landed rows of ``readers``, and everybody else's rows in them.

    Whole events meet the readers only here; all later steps read the result.
    """
    landed = store.read(LANDED)
    held = [tuple(r) for r in landed.join(readers, "user_pseudo_id", "left_semi").select("property", "event_day").distinct().collect()]
    return held, without_readers(landed.where(_stored_in(held)), readers).checkpoint()


def events_after(store: TableStore, held: list[tuple[str, dt.date]], kept: DataFrame) -> DataFrame:
    """The landed events as they will be once the partitions ``held`` have only the rows ``kept``."""
    return landed_events(store).where(~_stored_in(held)).unionByName(kept.select(*schemas.LANDED_EVENTS.fieldNames()))


def erase_readers(store: TableStore, readers: DataFrame, held: list[tuple[str, dt.date]], kept: DataFrame) -> None:
    """Erase the readers' quarantined rows, and leave only the rows ``kept`` in the landed partitions ``held``.

    ``readers`` and ``kept`` must not be read from the tables any more. The file table still
    tells how many rows were delivered.
    """
    bad = store.read(QUARANTINE)
    if not bad.join(readers, "user_pseudo_id", "left_semi").isEmpty():
        store.overwrite(QUARANTINE, without_readers(bad, readers).checkpoint())
    if held:
        left = {tuple(r) for r in kept.select("property", "event_day").distinct().collect()}
        store.overwrite_partitions(LANDED, kept)
        store.clear_partitions(LANDED, [{"property": prop, "event_day": day} for prop, day in held if (prop, day) not in left])
