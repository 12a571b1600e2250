"""Stored facts and marts of one site, and the jobs that maintain them.

``Warehouse`` ties the plans to a ``TableStore``:

* ``run(kind, as_of)`` is a daily run of a fact (``v2``, ``v1`` or
  ``video``): recompute the window ``as_of - lookback .. as_of``, replace
  exactly those dates, expire dates before the retention cutoff, and record
  the run;
* ``backfill(kind, start, end)`` runs the daily job for every run
  date of a span in order. Runs are processed in batches: one Spark job
  computes what a batch of consecutive daily runs leaves behind (see
  ``plans.content``), replaces the batch's dates, and records the batch's
  last run date. A stopped backfill resumes after the last recorded run;
  calling it again when it is finished changes nothing;
* ``land`` brings the landed copy of the export up to date. Days whose events
  changed count as not yet processed, so the next question repeats the runs
  from the first changed day on;
* ``fact_at`` and ``*_mart_at`` give a table as of any run date. There is one
  history: a date is final ``lookback`` days later, so an earlier run date only
  differs in its own window and in dates that have expired since, and just
  those are computed again;
* ``rebuild_*_mart`` replace a whole mart from its stored fact;
  ``refresh_*_mart`` replace only the window's dates, leaving older mart
  dates (and their staff attributes) as they were;
* ``refresh_chain`` runs the morning sequence, each step after the previous
  one has finished; a failing step raises and stops the later ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.config import DEFAULT, V1, V2, FactVersion, SiteConfig
from newsdesk.functions.dates import as_date, refresh_window, retention_cutoff, spans
from newsdesk.functions.sketches import estimate
from newsdesk.operators.extract import content_views
from newsdesk.plans.content import aggregate_views, fact_from_groups
from newsdesk.plans.marts import content_mart, video_mart
from newsdesk.plans.video import aggregate_plays, fact_from_plays
from newsdesk.sources import schemas
from newsdesk.sources.raw_events import event_day, read_raw_events, window_events
from newsdesk.sources.rosters import load_authors, load_editors
from newsdesk.sources.landing import FILES, LANDED, erase_readers, events_after, inactive_readers, land_raw_events, landed_events, rows_to_keep
from newsdesk.sources.tables import IN_PLACE_BYTES, TableStore, compiled, files_state, setting

CONTENT_TABLES = {"v2": "content_daily", "v1": "content_daily_v1"}
CONTENT_SCHEMAS = {"v2": schemas.CONTENT_DAILY, "v1": schemas.CONTENT_DAILY_V1}
VIDEO_TABLE = "video_daily"
CONTENT_MART = "content_mart"
VIDEO_MART = "video_mart"
# Log entry of a full content mart rebuild; the state of the roster files follows it.
ROSTERS_USED = "rosters in content_mart: "
# Rows of one date that a single task groups and writes.
ROWS_A_TASK = 200_000


def _day_parts(rows: DataFrame) -> int:
    """Over how many tasks to deal each date, so that the largest one fits."""
    return 1 + (rows.groupBy("event_date").count().agg(F.max("count")).first()[0] or 0) // ROWS_A_TASK


class Warehouse:
    def __init__(self, spark: SparkSession, store: TableStore, events_path: str,
                 authors_path: str | None = None, editors_path: str | None = None,
                 cfg: SiteConfig = DEFAULT, batch_days: int = 92):
        self.spark = spark
        self.store = store
        self.events_path = events_path
        self.authors_path = authors_path
        self.editors_path = editors_path
        self.cfg = cfg
        self.batch_days = batch_days
        self._landed_state: str | None = None

    # -- inputs ------------------------------------------------------------
    def events(self) -> DataFrame:
        """The events: the landed copy while it is up to date, else the export itself."""
        if self._landed_state is not None and self._landed_state == files_state(self.spark, self.events_path):
            return landed_events(self.store)
        return read_raw_events(self.spark, self.events_path)

    def land(self, recount: bool = True) -> DataFrame:
        """Land what is new or changed in the export, partitioned by property and event day.

        Runs and backfill batches then read only the partitions of their dates,
        instead of scanning the whole export each time. Without ``recount``,
        late rows are landed but the runs of their days stay finished.
        """
        state = files_state(self.spark, self.events_path)
        if state != self._landed_state:
            land_raw_events(self.spark, self.events_path, self.store, before_write=self.store.redo_from if recount else None)
            self._landed_state = state
        return landed_events(self.store)

    def authors(self) -> DataFrame:
        return load_authors(self.spark, self.authors_path)

    def editors(self) -> DataFrame:
        return load_editors(self.spark, self.editors_path)

    def event_span(self) -> tuple[dt.date, dt.date]:
        """First and last valid event date: from the landed partitions, else from one column of the export."""
        events = self.events()
        if "event_day" in events.columns:
            days = self.store.partition_dates(LANDED, "event_day")
            return days[0], days[-1]
        return tuple(events.select(event_day().alias("d")).agg(F.min("d"), F.max("d")).first())

    # -- facts ---------------------------------------------------------------
    def _fact_table(self, kind: str) -> tuple[str, int]:
        if kind == "video":
            self.store.ensure(VIDEO_TABLE, schemas.VIDEO_DAILY)
            return VIDEO_TABLE, self.cfg.retention_months
        version = V2 if kind == "v2" else V1
        name = CONTENT_TABLES[kind]
        self.store.ensure(name, CONTENT_SCHEMAS[kind])
        return name, version.retention_months(self.cfg)

    def _rows(self, kind: str, first_run: dt.date, last_run: dt.date, events: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Aggregated events (all, or those given) of the runs' dates, and the fact rows that the runs leave.

        The aggregated events are checkpointed once: both the dictionaries and
        the output read them, and their dates are the dates that get rows.
        """
        events = self.events() if events is None else events
        if kind == "video":
            with compiled(self.spark):
                groups = aggregate_plays(events, first_run, last_run, self.cfg).checkpoint(eager=True)
            return groups, fact_from_plays(groups, first_run, last_run, self.cfg)
        version: FactVersion = V2 if kind == "v2" else V1
        with compiled(self.spark):
            groups = aggregate_views(events, first_run, last_run, self.cfg, version).checkpoint(eager=True)
        return groups, fact_from_groups(groups, first_run, last_run, self.cfg, version, _day_parts(groups))

    def _runs(self, kind: str, first_run: dt.date, last_run: dt.date) -> None:
        """Apply the daily runs ``first_run..last_run`` in order as one step."""
        table, months = self._fact_table(kind)
        groups, rows = self._rows(kind, first_run, last_run)
        cutoff = retention_cutoff(last_run, months)
        first = first_run - dt.timedelta(days=self.cfg.lookback_days)
        filled = [r[0] for r in groups.select("event_date").distinct().collect()]
        self.store.replace_dates(table, rows.where(F.col("event_date") >= F.lit(cutoff)), first, last_run,
                                 dates_with_rows=[d for d in filled if d >= cutoff], in_place=kind != "video")
        self.store.expire_before(table, cutoff)
        self.store.record_runs(table, first_run, last_run)

    def run(self, kind: str, as_of) -> DataFrame:
        """One daily run (``kind`` is ``v2``, ``v1`` or ``video``); returns the stored table."""
        a = as_date(as_of)
        self._runs(kind, a, a)
        return self.store.read(self._fact_table(kind)[0])

    def backfill(self, kind: str, start, end, batch_days: int | None = None) -> DataFrame:
        """Daily runs for every run date ``start..end`` in order, from the first unfinished one on.

        Runs after an unfinished one are repeated, since each rewrites dates of those before it.

        A run before ``end`` keeps only the date ``lookback`` days before it
        (later runs rewrite the rest of its window). Runs whose kept date lies
        before the retention cutoff of ``end`` therefore leave nothing in the
        final table; they are recorded as done without being computed.
        """
        start, end = as_date(start), as_date(end)
        table, months = self._fact_table(kind)
        done = self.store.finished_runs(table)
        nxt = start
        while nxt <= end and nxt in done:
            nxt += dt.timedelta(days=1)
        first_useful = retention_cutoff(end, months) + dt.timedelta(days=self.cfg.lookback_days)
        if nxt < first_useful <= end:
            self.store.record_runs(table, nxt, first_useful - dt.timedelta(days=1))
            nxt = first_useful
        step = batch_days or self.batch_days
        while nxt <= end:
            last = min(nxt + dt.timedelta(days=step - 1), end)
            self._runs(kind, nxt, last)
            nxt = last + dt.timedelta(days=1)
        return self.store.read(table)

    def fact(self, kind: str) -> DataFrame:
        return self.store.read(self._fact_table(kind)[0])

    def is_past(self, kind: str, as_of) -> bool:
        """Whether the stored fact already reaches beyond the run date ``as_of``."""
        newest = self.store.newest_run(self._fact_table(kind)[0])
        return newest is not None and newest > as_date(as_of)

    def fact_at(self, kind: str, as_of) -> DataFrame:
        """The fact as left by running every day from the export's first date through ``as_of``."""
        a = as_date(as_of)
        table, months = self._fact_table(kind)
        newest = max(a, self.store.newest_run(table) or a)
        self.backfill(kind, self.event_span()[0], newest)
        if newest == a:
            return self.store.read(table)
        one = dt.timedelta(days=1)
        lookback = dt.timedelta(days=self.cfg.lookback_days)
        cutoff, first_stored, window = retention_cutoff(a, months), retention_cutoff(newest, months), a - lookback
        day = F.col("event_date")
        rows = self.store.read(table).where((day >= F.lit(cutoff)) & (day < F.lit(window)))
        expired = min(first_stored, window) - one
        if cutoff <= expired:
            again = self._rows(kind, cutoff + lookback, expired + lookback)[1]
            rows = rows.unionByName(again.where(day.between(F.lit(cutoff), F.lit(expired))))
        return rows.unionByName(self._rows(kind, a, a)[1])

    # -- summaries -------------------------------------------------------------
    def daily_table(self, table: str, schema: T.StructType, rows: Callable[[DataFrame], DataFrame], last) -> DataFrame:
        """A stored table that ``rows`` makes from the counted content views of each day, up to the day ``last``.

        Only days that are new or changed since are computed.
        """
        self.store.ensure(table, schema)
        (first, _), last = self.event_span(), as_date(last)
        done = self.store.finished_runs(table)
        missing = [day for day in (first + dt.timedelta(days=k) for k in range((last - first).days + 1)) if day not in done]
        if missing:
            views = content_views(window_events(self.events(), missing[0], missing[-1]), self.cfg)
            self.store.replace_dates(table, rows(views), missing[0], missing[-1])
            self.store.record_runs(table, missing[0], missing[-1])
        return self.store.read(table).where(F.col("event_date") <= F.lit(last))

    def whole_table(self, table: str, schema: T.StructType, rows: Callable[[DataFrame], DataFrame], last) -> DataFrame:
        """A stored table that ``rows`` makes from all counted content views up to the day ``last``.

        It is for rows that later days can still change, so a new or changed day makes the table anew.
        """
        self.store.ensure(table, schema)
        last = as_date(last)
        if self.store.last_run(table) != last:
            views = content_views(window_events(self.events(), self.event_span()[0], last), self.cfg)
            self.store.overwrite(table, rows(views))
            self.store.redo_all(table)
            self.store.record_run(table, last)
        return self.store.read(table)

    # -- marts ---------------------------------------------------------------
    def _content_mart_rows(self, fact: DataFrame) -> DataFrame:
        return content_mart(fact, self.authors(), self.editors(), self.cfg)

    def _mart_rows(self, mart: str, fact: DataFrame) -> DataFrame:
        return video_mart(fact, day_parts=_day_parts(fact)) if mart == VIDEO_MART else self._content_mart_rows(fact)

    def _mart_kind(self, mart: str) -> str:
        """The kind of fact that ``mart`` is made from; registers the mart."""
        self.store.ensure(mart, schemas.VIDEO_MART if mart == VIDEO_MART else schemas.CONTENT_MART)
        return "video" if mart == VIDEO_MART else "v2"

    def _rosters_job(self) -> str:
        return ROSTERS_USED + files_state(self.spark, self.authors_path, self.editors_path)

    def _rebuild(self, mart: str, as_of: dt.date) -> DataFrame:
        kind = self._mart_kind(mart)
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", str(IN_PLACE_BYTES)):
            self.store.overwrite(mart, self._mart_rows(mart, self.fact(kind)), in_place=True)
        if mart == CONTENT_MART:
            self.store.redo_all(ROSTERS_USED)
            self.store.record_run(self._rosters_job(), as_of)
        self.store.record_run(mart, as_of)
        return self.store.read(mart)

    def _refresh(self, mart: str, first: dt.date, last: dt.date) -> DataFrame:
        """Replace the mart's dates ``first..last``.

        The run is recorded only if no earlier run is missing, so that a mart
        with a gap is not taken for a complete one.
        """
        fact = self.fact(self._mart_kind(mart)).where(F.col("event_date").between(F.lit(first), F.lit(last)))
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", str(IN_PLACE_BYTES)):
            self.store.replace_dates(mart, self._mart_rows(mart, fact), first, last, in_place=True)
        built = self.store.last_run(mart)
        if built is not None and self._first_changed(built) >= first:
            self.store.record_run(mart, last)
        return self.store.read(mart)

    def _first_changed(self, built: dt.date) -> dt.date:
        """The first date that runs after ``built`` rewrite."""
        return built + dt.timedelta(days=1 - self.cfg.lookback_days)

    def _mart_at(self, mart: str, as_of) -> DataFrame:
        a = as_date(as_of)
        kind = self._mart_kind(mart)
        fact = self.fact_at(kind, a)
        if self.is_past(kind, a):
            return self._mart_rows(mart, fact).select(*self.store.read(mart).columns)
        built = self.store.last_run(mart)
        if built is None or (mart == CONTENT_MART and not self.store.finished_runs(self._rosters_job())):
            self._rebuild(mart, a)
        elif built < a:
            self._refresh(mart, self._first_changed(built), a)
        cutoff = retention_cutoff(a, self._fact_table(kind)[1])
        return self.store.read(mart).where(F.col("event_date") >= F.lit(cutoff))

    def content_mart_at(self, as_of) -> DataFrame:
        """The content mart of the fact through ``as_of``; a stored mart is extended, not rebuilt."""
        return self._mart_at(CONTENT_MART, as_of)

    def video_mart_at(self, as_of) -> DataFrame:
        """The video mart of the fact through ``as_of``; a stored mart is extended, not rebuilt."""
        return self._mart_at(VIDEO_MART, as_of)

    def rebuild_content_mart(self, as_of) -> DataFrame:
        return self._rebuild(CONTENT_MART, as_date(as_of))

    def rebuild_video_mart(self, as_of) -> DataFrame:
        return self._rebuild(VIDEO_MART, as_date(as_of))

    def refresh_content_mart(self, as_of) -> DataFrame:
        return self._refresh(CONTENT_MART, *refresh_window(as_date(as_of), self.cfg.lookback_days))

    def refresh_video_mart(self, as_of) -> DataFrame:
        return self._refresh(VIDEO_MART, *refresh_window(as_date(as_of), self.cfg.lookback_days))

    # -- morning sequence --------------------------------------------------------
    def prepare(self, mart: str, as_of) -> None:
        """Bring a mart and its fact to the state of the morning before ``as_of``.

        If that day's run is already stored it stays, since every step can be repeated.
        """
        a = as_date(as_of)
        newest = self.store.newest_run(self._fact_table(self._mart_kind(mart))[0])
        self._mart_at(mart, a if newest == a else a - dt.timedelta(days=1))

    def refresh_chain(self, as_of) -> None:
        """Content fact, video fact, content mart, video mart — in that order."""
        a = as_date(as_of)
        self._runs("v2", a, a)
        self._runs("video", a, a)
        self.refresh_content_mart(a)
        self.refresh_video_mart(a)

    # -- deliveries --------------------------------------------------------------
    def take_delivery(self, as_of) -> None:
        """Land what has arrived and bring facts and marts up to the run date ``as_of``, leaving older history as it is.

        The first delivery builds both histories and marts. After each further
        one only the morning sequences of the run dates since then are run, so
        late rows count if a run's window still reaches their day, else they are
        landed only. A stopped call is finished by calling it again.
        """
        a, one = as_date(as_of), dt.timedelta(days=1)
        self.land(recount=False)
        built = [self.store.last_run(mart) for mart in (CONTENT_MART, VIDEO_MART)]
        if None in built:
            for kind in ("v2", "video"):
                self.backfill(kind, self.event_span()[0], a)
            for mart in (CONTENT_MART, VIDEO_MART):
                self._rebuild(mart, a)
            return
        for mart in (CONTENT_MART, VIDEO_MART):
            self._mart_kind(mart)
        day = min(built) + one
        while day <= a:
            self.refresh_chain(day)
            day += one

    def _delivered(self) -> DataFrame:
        """Per landed event day: its deliveries and the rows that came with them.

        A delivery is one file or folder inside the export's folder.
        """
        inside = F.substring_index("path", f"/{self.events_path.rstrip('/').rpartition('/')[2]}/", -1)
        return (self.store.read(FILES).where("property IS NOT NULL AND event_day IS NOT NULL").groupBy("event_day")
                .agg(F.count_distinct(F.substring_index(inside, "/", 1)).cast("int").alias("deliveries"), F.sum("row_count").alias("landed_rows")))

    def _with_counts(self, days: DataFrame, **more: tuple[DataFrame, F.Column]) -> DataFrame:
        """What the facts and marts count of each event day, 0 where they have no rows.

        ``more`` names further columns, each an aggregate of a table with ``event_date``.
        """
        counts = {"content_views": (self.fact("v2"), F.sum("total_views")), "video_plays": (self.fact("video"), F.sum("total_video_plays")),
                  "content_mart_views": (self.store.read(CONTENT_MART), F.sum("total_views")),
                  "video_mart_plays": (self.store.read(VIDEO_MART), F.sum("total_video_plays"))}
        for name, (table, measure) in (counts | more).items():
            counted = table.groupBy(F.col("event_date").alias("event_day")).agg(measure.alias("_counted"))
            days = days.join(counted, "event_day", "left").withColumn(name, F.coalesce("_counted", F.lit(0))).drop("_counted")
        return days.orderBy("event_day")

    def delivery_report(self) -> DataFrame:
        """Per landed event day: its deliveries and rows, and what the facts and marts count of it."""
        return self._with_counts(self._delivered())

    # -- erasure -----------------------------------------------------------------
    def forget_readers(self, since) -> None:
        """Erase readers not seen on or after the day ``since`` from landed events, facts and marts.

        Fact dates that counted one of their events, or whose item metadata may come
        from one, are counted again without them; all others stay as they are. The
        landed rows go last, so calling it again after a stop finds the same readers
        and finishes the work. Other stored summaries are made anew when next asked for.

        The export's own files are not touched. If it delivers such rows again, call this again.
        """
        readers = inactive_readers(landed_events(self.store), as_date(since)).checkpoint()
        held, kept = rows_to_keep(self.store, readers)
        if held:
            days, events, recounted = sorted({day for _, day in held}), events_after(self.store, held, kept), {}
            for kind, mart in (("v2", CONTENT_MART), ("v1", None), ("video", VIDEO_MART)):
                recounted |= {self._fact_table(kind)[0]: kind, mart: kind}
                self._recount(kind, mart, days, events)
            for job in self.store.jobs():
                if job not in recounted and not job.startswith(ROSTERS_USED):
                    self.store.redo_all(job)
        erase_readers(self.store, readers, held, kept)

    def _recount(self, kind: str, mart: str | None, days: list[dt.date], events: DataFrame) -> None:
        """Make the stored fact dates that events of ``days`` can change, and the mart's, anew from ``events``."""
        table, months = self._fact_table(kind)
        newest = self.store.newest_run(table)
        if newest is None:
            return
        cutoff, lookback = retention_cutoff(newest, months), dt.timedelta(days=self.cfg.lookback_days)
        window = [dt.timedelta(days=k) for k in range(self.cfg.lookback_days + 1)]
        for first, last in spans((day - back for day in days for back in window if cutoff <= day - back <= newest), self.batch_days):
            asked = F.col("event_date").between(F.lit(first), F.lit(last))
            groups, rows = self._rows(kind, min(first + lookback, newest), min(last + lookback, newest), events)
            self.store.replace_dates(table, rows, first, last, [r[0] for r in groups.where(asked).select("event_date").distinct().collect()])
            if mart and self.store.last_run(mart):
                self._mart_kind(mart)
                new = self._mart_rows(mart, self.fact(kind).where(asked)).checkpoint()
                self.store.replace_dates(mart, new, first, last, [r[0] for r in new.select("event_date").distinct().collect()])

    def erasure_report(self) -> DataFrame:
        """Per event day ever landed: rows erased since and kept, and what the facts and marts count of it."""
        left = landed_events(self.store).groupBy("event_day").agg(F.count("*").alias("_left"))
        kept = F.coalesce("_left", F.lit(0))
        days = self._delivered().join(left, "event_day", "left").select(
            "event_day", (F.col("landed_rows") - kept).alias("erased_events"), kept.alias("kept_events"))
        counted = self._with_counts(days, content_users=(self.fact("v2"), estimate("users_sketch")))
        return counted.select("event_day", "erased_events", "kept_events", "content_views", "content_users", "video_plays", "content_mart_views", "video_mart_plays")

    def window_summary(self, as_of) -> DataFrame:
        """Rows and measure totals per table and window date, for checking a morning run."""
        first, last = refresh_window(as_date(as_of), self.cfg.lookback_days)
        tables = (("content_daily", self.fact_at("v2", last), "total_views"),
                  ("video_daily", self.fact_at("video", last), "total_video_plays"),
                  ("content_mart", self.content_mart_at(last), "total_views"),
                  ("video_mart", self.video_mart_at(last), "total_video_plays"))
        parts = []
        for name, rows, measure in tables:
            parts.append(rows
                         .where(F.col("event_date").between(F.lit(first), F.lit(last)))
                         .groupBy("event_date")
                         .agg(F.count(F.lit(1)).alias("row_count"), F.sum(measure).alias("measure_total"))
                         .select(F.lit(name).alias("table_name"), "event_date", "row_count", "measure_total"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("table_name", "event_date")
