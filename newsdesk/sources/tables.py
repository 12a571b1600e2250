"""Date-partitioned Parquet tables with window replacement and retention.

A ``TableStore`` keeps its tables under one root folder and registers each as
a partitioned table in the session catalog, so every change is a Spark SQL
statement:

* replacing a window of dates first empties each window date with a static
  ``INSERT OVERWRITE ... PARTITION`` of no rows, then writes the new rows with
  a dynamic partition overwrite; a window date that gets no new rows ends
  absent, and dates outside the window are never touched;
* expiring history empties the partitions before a cutoff the same way;
* a full rebuild is a static overwrite of the whole table.

Plain Parquet has no transactions, so a window replacement is not atomic
across dates. Jobs are written so that rerunning an unfinished step gives the
same table, and a small run log records finished steps so that a stopped
sequence resumes at the first unfinished one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.sources.schemas import columns

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = columns("job STRING, as_of DATE, finished_at TIMESTAMP, redo BOOLEAN")
ROOT_SETTING = "spark.newsdesk.tables"
#: Bytes of input that a task reads to write its rows in place: few enough to sort them in memory.
IN_PLACE_BYTES = 16 << 20
#: The JVM never compiles longer methods, but interprets them for every row.
COMPILED_BYTES = 8000


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.newsdesk.tables``, else ``spark.checkpoint.dir``.

    Tables outlive a session, so name a lasting folder. When both settings are
    unset and Spark runs in local mode, a fresh temporary folder is made and
    serves the session; on a cluster that is an error, since a machine-local
    folder would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get(ROOT_SETTING, None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {ROOT_SETTING} or spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="newsdesk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    spark.conf.set(ROOT_SETTING, root)
    return root


def _path_and_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(p), system


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme."""
    return _path_and_system(spark, path)[0].toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    p, system = _path_and_system(spark, path)
    return system.getFileStatus(p).isDirectory()


def files_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the paths' sizes, file counts and modification times; it changes when files arrive or change."""
    parts = []
    for path in paths:
        p, system = _path_and_system(spark, path)
        summary = system.getContentSummary(p)
        parts.append((p.toString(), summary.getLength(), summary.getFileCount(), system.getFileStatus(p).getModificationTime()))
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value: str | dt.date) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def compiled(spark: SparkSession):
    """Work whose code is kept in methods short enough to be compiled, however many parameters a row looks up."""
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", str(COMPILED_BYTES))


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", mode), compiled(spark):
        yield


class TableStore:
    """A set of partitioned tables under ``root``, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "newsdesk_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        self._schemas: dict[str, tuple[T.StructType, tuple[str, ...]]] = {}
        self._finished: dict[str, set[dt.date]] | None = None
        self._newest: dict[str, dt.date] = {}

    # -- catalog -----------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def ensure(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ("event_date",)) -> str:
        """Register ``table`` (creating its folder if needed); returns the qualified name."""
        self._schemas[table] = (schema, tuple(partition_by))
        if not self.exists(table):
            data = [f for f in schema.fields if f.name not in partition_by]
            parts = [schema[c] for c in partition_by]
            cols = _ddl(T.StructType(data + parts))
            clause = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet OPTIONS (compression 'zstd') {clause} "
                f"LOCATION '{self.path(table)}'")
            if partition_by and self._folder_exists(self.path(table)):
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        return self.name(table)

    def _folder_exists(self, path: str) -> bool:
        p, system = _path_and_system(self.spark, path)
        return system.exists(p)

    def read(self, table: str) -> DataFrame:
        """The table, with columns in its declared order (partition columns in place)."""
        df = self.spark.table(self.name(table))
        if table in self._schemas:
            return df.select(*self._schemas[table][0].fieldNames())
        return df

    def partition_dates(self, table: str, column: str = "event_date") -> list[dt.date]:
        """Distinct dates of a date partition column, from the catalog (no data is read)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = set()
        for (spec,) in rows:
            value = dict(kv.split("=", 1) for kv in spec.split("/"))[column]
            if value != "__HIVE_DEFAULT_PARTITION__":
                out.add(dt.date.fromisoformat(value))
        return sorted(out)

    # -- writes ------------------------------------------------------------
    def _columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def _prepared(self, table: str, df: DataFrame, in_place: bool = False) -> DataFrame:
        """Rows in the table's column order, rebalanced on its partition columns unless they stay ``in_place``.

        The rebalance lets adaptive execution cut each partition's rows into
        files of the advisory size: a large date is split over several tasks
        and small dates are merged, instead of every task writing a small file
        into every date it holds.
        """
        parts = self._schemas.get(table, (None, ()))[1]
        out = df.select(*self._columns(table))
        return out.hint("rebalance", *parts) if parts and not in_place else out

    def _empty_select(self, table: str) -> str:
        schema, parts = self._schemas[table]
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in schema.fields if f.name not in parts)
        return f"SELECT {cols} WHERE false"

    def clear_partitions(self, table: str, partitions: list[dict]) -> None:
        """Empty the given partitions (column to value) and drop them from the catalog."""
        for values in partitions:
            spec = ", ".join(f"{column} = {_literal(value)}" for column, value in values.items())
            with _overwrite_mode(self.spark, "static"):
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({spec}) " + self._empty_select(table))
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def clear_dates(self, table: str, dates) -> None:
        """Empty the given date partitions and drop them from the catalog."""
        self.clear_partitions(table, [{"event_date": day} for day in sorted(set(dates))])

    def replace_dates(self, table: str, df: DataFrame, first: dt.date, last: dt.date,
                      dates_with_rows=None, in_place: bool = False) -> None:
        """Make the dates ``first..last`` hold exactly the rows of ``df``.

        Dates without rows end absent; other dates are untouched. When the
        caller knows which dates ``df`` has rows for, only the other stored
        window dates are emptied first, and the dynamic overwrite swaps the
        rest; otherwise every stored window date is emptied first. ``in_place``
        is for rows whose dates already lie in few tasks each.
        """
        window = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        stored = set(self.partition_dates(table))
        keep = set(dates_with_rows) if dates_with_rows is not None else set()
        self.clear_dates(table, [d for d in window if d in stored and d not in keep])
        rows = df.where(F.col("event_date").between(F.lit(first), F.lit(last)))
        with _overwrite_mode(self.spark, "dynamic"):
            self._prepared(table, rows, in_place).write.insertInto(self.name(table), overwrite=True)

    def expire_before(self, table: str, cutoff: dt.date) -> None:
        """Remove every date before ``cutoff``."""
        self.clear_dates(table, [d for d in self.partition_dates(table) if d < cutoff])

    def overwrite(self, table: str, df: DataFrame, in_place: bool = False) -> None:
        """Replace the whole table with ``df``; ``in_place`` is that of ``replace_dates``."""
        with _overwrite_mode(self.spark, "static"):
            self._prepared(table, df, in_place).write.insertInto(self.name(table), overwrite=True)

    def overwrite_partitions(self, table: str, df: DataFrame, in_place: bool = False) -> None:
        """Replace the partitions that ``df`` has rows for; leave the others.

        With ``in_place`` each task writes its own rows, without a shuffle. It is for
        rows whose partitions each lie in few tasks.
        """
        with _overwrite_mode(self.spark, "dynamic"):
            self._prepared(table, df, in_place).write.insertInto(self.name(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        df.select(*self._columns(table)).write.insertInto(self.name(table))

    # -- run log -----------------------------------------------------------
    def _ensure_log(self) -> None:
        self.ensure(RUN_LOG, RUN_LOG_SCHEMA, partition_by=())

    def _log(self) -> dict[str, set[dt.date]]:
        """Finished run dates per job, read once and kept in step with later entries."""
        if self._finished is None:
            self._ensure_log()
            self._finished = {}
            for job, as_of, redo in self.read(RUN_LOG).orderBy("finished_at").select("job", "as_of", "redo").collect():
                self._apply(job, [as_of], redo)
        return self._finished

    def _apply(self, job: str, days: list[dt.date], redo: bool) -> None:
        done = self._finished.setdefault(job, set())
        if redo:
            done.difference_update([day for day in done if day >= days[0]])
        else:
            done.update(days)
            self._newest[job] = max([*days, self._newest.get(job, days[0])])

    def _record(self, entries: list[tuple[str, dt.date]], redo: bool) -> None:
        self._log()
        rows = self.spark.createDataFrame([(job, day, redo) for job, day in entries], "job STRING, as_of DATE, redo BOOLEAN") \
            .withColumn("finished_at", F.current_timestamp())
        self.append(RUN_LOG, rows.coalesce(1))
        for job, day in entries:
            self._apply(job, [day], redo)

    def record_runs(self, job: str, first: dt.date, last: dt.date) -> None:
        """Record the run dates ``first..last`` as finished."""
        self._record([(job, first + dt.timedelta(days=i)) for i in range((last - first).days + 1)], redo=False)

    def record_run(self, job: str, as_of: dt.date) -> None:
        self.record_runs(job, as_of, as_of)

    def redo_from(self, day: dt.date) -> None:
        """Count every job's runs from ``day`` on as unfinished, since their input changed."""
        stale = [job for job, done in self._log().items() if any(d >= day for d in done)]
        if stale:
            self._record([(job, day) for job in stale], redo=True)

    def redo_all(self, prefix: str) -> None:
        """Count all runs of the jobs whose name starts with ``prefix`` as unfinished."""
        stale = [(job, min(done)) for job, done in self._log().items() if done and job.startswith(prefix)]
        if stale:
            self._record(stale, redo=True)

    def finished_runs(self, job: str) -> set[dt.date]:
        """All run dates recorded as finished for ``job`` and not to be redone."""
        return self._log().get(job, set())

    def jobs(self) -> list[str]:
        """The jobs with finished runs."""
        return [job for job, done in self._log().items() if done]

    def last_run(self, job: str) -> dt.date | None:
        """The latest run date recorded as finished for ``job``."""
        return max(self.finished_runs(job), default=None)

    def newest_run(self, job: str) -> dt.date | None:
        """The latest run date ever finished for ``job``, to be redone or not: how far its table reaches."""
        self._log()
        return self._newest.get(job)
