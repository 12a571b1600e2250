"""Window replacement, expiry, restartable backfills and restartable streams."""

import datetime as dt
import os

import pytest
from builders import fact_df
from pyspark.sql import functions as F

from newsdesk.functions import sketches
from newsdesk.sources import schemas
from newsdesk.sources.tables import TableStore
from newsdesk.streaming import live
from newsdesk.warehouse import Warehouse

D = dt.date


def dates_of(df):
    return sorted({r[0] for r in df.select("event_date").collect()})


def test_replace_window_and_expire(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    store.ensure("t", schemas.VIDEO_DAILY)
    old = fact_df(spark, schemas.VIDEO_DAILY, [dict(event_date=D(2024, 1, d), item_id="old", total_video_plays=1,
                                                    users=["u"]) for d in range(24, 31)])
    store.replace_dates("t", old, D(2024, 1, 24), D(2024, 1, 30))
    new = fact_df(spark, schemas.VIDEO_DAILY, [dict(event_date=D(2024, 1, d), item_id="new", total_video_plays=2,
                                                    users=["u"]) for d in (28, 29, 30)])
    store.replace_dates("t", new, D(2024, 1, 25), D(2024, 1, 30))
    got = {(r["event_date"].day, r["item_id"]) for r in store.read("t").collect()}
    assert got == {(24, "old"), (28, "new"), (29, "new"), (30, "new")}
    store.expire_before("t", D(2024, 1, 29))
    assert dates_of(store.read("t")) == [D(2024, 1, 29), D(2024, 1, 30)]
    assert store.partition_dates("t") == [D(2024, 1, 29), D(2024, 1, 30)]


def test_rerun_and_reopen_leave_the_table_unchanged(spark, scratch_dir, sf001):
    root = os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, TableStore(spark, root), os.path.join(sf001, "raw_events.parquet"))
    wh.run("video", "2026-12-31")
    first = sorted((tuple(r) for r in wh.fact("video").drop("users_sketch").collect()), key=repr)
    wh.run("video", "2026-12-31")
    again = sorted((tuple(r) for r in wh.fact("video").drop("users_sketch").collect()), key=repr)
    assert first == again and len(first) > 0
    assert dates_of(wh.fact("video")) == [D(2026, 12, d) for d in range(26, 32)]


class Stop(Exception):
    pass


def summary(df):
    return sorted((r[0], r[1], r[2]) for r in df.groupBy("event_date", "platform").agg(
        F.sum("total_views"), sketches.estimate("users_sketch")).collect())


def test_backfill_resumes_after_a_stop(spark, scratch_dir, sf001, monkeypatch):
    events = os.path.join(sf001, "raw_events.parquet")
    straight = Warehouse(spark, TableStore(spark, os.path.join(scratch_dir, "straight")), events, batch_days=20)
    straight.backfill("v2", "2026-11-10", "2026-12-31")
    stopped = Warehouse(spark, TableStore(spark, os.path.join(scratch_dir, "stopped")), events, batch_days=20)
    real = Warehouse._runs
    calls = []

    def flaky(self, kind, first, last):
        calls.append(first)
        if len(calls) == 2:
            raise Stop()
        return real(self, kind, first, last)

    monkeypatch.setattr(Warehouse, "_runs", flaky)
    with pytest.raises(Stop):
        stopped.backfill("v2", "2026-11-10", "2026-12-31")
    monkeypatch.setattr(Warehouse, "_runs", real)
    assert stopped.store.last_run("content_daily") == D(2026, 11, 29)
    stopped.backfill("v2", "2026-11-10", "2026-12-31")
    assert summary(stopped.fact("v2")) == summary(straight.fact("v2"))
    before = summary(stopped.fact("v2"))
    stopped.backfill("v2", "2026-11-10", "2026-12-31")
    assert summary(stopped.fact("v2")) == before


def write_parts(spark, sf001, folder, days, name):
    raw = spark.read.schema(schemas.RAW_EVENTS).parquet(os.path.join(sf001, "raw_events.parquet"))
    part = raw.where(F.col("event_date").isin(*days))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "incoming", name))
    return raw.where(F.col("event_date").isin(*days))


def test_stream_restarts_without_double_counting(spark, scratch_dir, sf001):
    folder = os.path.join(scratch_dir, "feed")
    store = TableStore(spark, os.path.join(scratch_dir, "stream_store"))
    checkpoint = os.path.join(scratch_dir, "ckpt")
    early = write_parts(spark, sf001, folder, ["20261229", "20261230"], "a")
    write_parts(spark, sf001, folder, ["20261231"], "b")

    def run():
        events = live.read_event_stream(spark, os.path.join(folder, "incoming", "*"), max_files_per_trigger=1)
        return live.run_to_table(live.view_counts(events), store, "views", live.VIEW_COUNTS,
                                 ["event_date", "platform", "page_type", "item_id"], checkpoint)

    run()
    # late events for an earlier date arrive after the stream has stopped
    write_parts(spark, sf001, folder, ["20261215"], "c")
    result = run()
    run()
    raw = spark.read.schema(schemas.RAW_EVENTS).parquet(os.path.join(sf001, "raw_events.parquet")) \
        .where(F.col("event_date").isin("20261229", "20261230", "20261231", "20261215"))
    from newsdesk.sources.raw_events import event_day
    expected = live.view_counts(raw.withColumn("event_day", event_day()))
    cols = ["event_date", "platform", "page_type", "item_id", "views"]
    assert sorted((tuple(r) for r in result.select(*cols).collect()), key=repr) == \
        sorted((tuple(r) for r in expected.select(*cols).collect()), key=repr)
    assert early.count() > 0


def test_stream_daily_users_uses_sketch_state(spark, scratch_dir, sf001):
    folder = os.path.join(scratch_dir, "feed2")
    store = TableStore(spark, os.path.join(scratch_dir, "users_store"))
    write_parts(spark, sf001, folder, ["20261230"], "a")
    write_parts(spark, sf001, folder, ["20261230", "20261231"], "b")
    events = live.read_event_stream(spark, os.path.join(folder, "incoming", "*"), max_files_per_trigger=1)
    out = live.run_to_table(live.daily_users(events), store, "users", live.DAILY_USERS,
                            ["event_date", "platform"], os.path.join(scratch_dir, "ckpt2"))
    raw = spark.read.schema(schemas.RAW_EVENTS).parquet(os.path.join(folder, "incoming", "*"))
    from newsdesk.operators.extract import content_views
    from newsdesk.sources.raw_events import event_day
    exact = content_views(raw.withColumn("event_day", event_day())).groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("v"),
        F.count_distinct(F.when(F.col("user_pseudo_id") != "", F.col("user_pseudo_id"))).alias("u"))
    joined = out.join(exact, ["event_date", "platform"])
    assert joined.count() == exact.count() == out.count()
    assert joined.where((F.col("views") != F.col("v"))
                        | ~sketches.within_bound(F.col("unique_users"), F.col("u"))).count() == 0


def test_backfill_covers_runs_made_out_of_order(spark, scratch_dir, sf001):
    events = os.path.join(sf001, "raw_events.parquet")

    def warehouse(name):
        return Warehouse(spark, TableStore(spark, os.path.join(scratch_dir, name)), events)

    straight, single, late = warehouse("straight_runs"), warehouse("single_first"), warehouse("late_start")
    straight.backfill("video", "2026-12-10", "2026-12-31")
    single.run("video", "2026-12-31")
    single.backfill("video", "2026-12-10", "2026-12-31")
    late.backfill("video", "2026-12-25", "2026-12-31")
    late.backfill("video", "2026-12-10", "2026-12-31")

    def rows(wh):
        return sorted(map(tuple, wh.fact("video").groupBy("event_date").agg(F.sum("total_video_plays"), F.count("*")).collect()))

    assert rows(single) == rows(late) == rows(straight) and len(rows(straight)) > 10


def test_streams_read_an_export_of_part_files(spark, scratch_dir, sf001):
    from newsdesk import jobs
    raw = spark.read.parquet(os.path.join(sf001, "raw_events.parquet"))
    raw.repartition(3).write.parquet(os.path.join(scratch_dir, "export", "raw_events.parquet"))
    for name in ("authors", "editors"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(scratch_dir, "export", f"{name}.parquet"))
    parts, whole = (jobs.stream_video_plays(spark, folder) for folder in (os.path.join(scratch_dir, "export"), sf001))
    assert parts.count() == whole.count() > 0 and parts.exceptAll(whole).isEmpty()
