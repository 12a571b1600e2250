"""An export that grows: what is landed and rewritten, and answers for earlier run dates."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from newsdesk import jobs
from newsdesk.functions import sketches
from newsdesk.sources import landing
from newsdesk.sources.landing import LANDED
from newsdesk.sources.tables import TableStore
from newsdesk.streaming import live
from newsdesk.warehouse import Warehouse

D = dt.date


@pytest.fixture()
def export(spark, scratch_dir, data_root):
    """A folder export of December, one file a day, of which only the first days have arrived."""
    source = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(os.path.join(folder, "raw_events.parquet"))
    for name in ("authors", "editors"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    events = spark.read.parquet(os.path.join(source, "raw_events.parquet"))

    def arrive(*days):
        for day in days:
            part = os.path.join(scratch_dir, f"part-{day}")
            events.where(F.col("event_date") == f"202612{day:02d}").coalesce(1).write.parquet(part)
            file = next(name for name in os.listdir(part) if name.endswith(".parquet"))
            shutil.copy(os.path.join(part, file), os.path.join(folder, "raw_events.parquet", f"day-{day}.parquet"))

    arrive(*range(12, 21))
    return folder, arrive


def partition_files(store, table, column):
    """The data files of each date of a stored table."""
    found = {}
    for folder, _, names in os.walk(store.path(table)):
        spec = dict(part.split("=", 1) for part in folder.split("/") if "=" in part)
        if column in spec:
            found.setdefault(D.fromisoformat(spec[column]), set()).update(n for n in names if n.startswith("part-"))
    return found


def changed_dates(before, after):
    return {day for day in before.keys() | after.keys() if before.get(day, set()) != after.get(day, set())}


def content(df):
    keys = ["event_date", "platform", "page_type", "vertical_name", "item_id", "item_title"]
    return sorted((tuple(r) for r in df.groupBy(*keys).agg(F.sum("total_views"), sketches.estimate("users_sketch")).collect()), key=repr)


def fresh(spark, folder, name):
    """A warehouse that has seen nothing yet."""
    return Warehouse(spark, TableStore(spark, os.path.join(folder, name)), *jobs.input_paths(folder))


def test_a_new_day_lands_alone_and_rewrites_its_window(spark, export):
    folder, arrive = export
    jobs.content_mart_rebuild(spark, folder)
    store = jobs.warehouse(spark, folder).store
    tables = ((LANDED, "event_day"), ("content_daily", "event_date"), ("content_mart", "event_date"))
    before = [partition_files(store, *table) for table in tables]
    arrive(21)
    mart = jobs.content_mart_rebuild(spark, folder)
    landed, fact, stored_mart = (changed_dates(old, partition_files(store, *table)) for old, table in zip(before, tables))
    window = {D(2026, 12, day) for day in range(16, 22)}
    assert landed == {D(2026, 12, 21)}
    assert D(2026, 12, 21) in fact <= window and D(2026, 12, 21) in stored_mart <= window
    assert content(mart) == content(fresh(spark, folder, "again").content_mart_at("2026-12-21"))


def test_an_earlier_run_date_needs_no_second_history(spark, export):
    folder, _ = export
    jobs.content_daily_v2_backfill(spark, folder)
    root = os.path.dirname(jobs.warehouse(spark, folder).store.root)
    before = partition_files(jobs.warehouse(spark, folder).store, "content_daily", "event_date")
    earlier = jobs.content_daily_v2_backfill(spark, folder, "2026-12-18")
    assert content(earlier) == content(fresh(spark, folder, "again").fact_at("v2", "2026-12-18"))
    assert os.listdir(root) == ["main"]
    assert before == partition_files(jobs.warehouse(spark, folder).store, "content_daily", "event_date")


def test_late_and_withdrawn_days_are_counted_again(spark, export):
    folder, arrive = export
    late = os.path.join(folder, "raw_events.parquet", "day-15.parquet")
    jobs.video_daily_backfill(spark, folder)
    shutil.copy(late, late.replace("day-15", "day-15-again"))
    doubled = jobs.video_daily_backfill(spark, folder).groupBy("event_date").agg(F.sum("total_video_plays"))
    expected = fresh(spark, folder, "again").fact_at("video", "2026-12-20").groupBy("event_date").agg(F.sum("total_video_plays"))
    assert sorted(map(tuple, doubled.collect())) == sorted(map(tuple, expected.collect()))
    os.remove(late)
    os.remove(late.replace("day-15", "day-15-again"))
    landed = jobs.land_raw_events(spark, folder)
    assert landed.where("event_date = '20261215'").isEmpty() and not landed.where("event_date = '20261216'").isEmpty()


def test_registered_streams_continue_when_a_part_file_arrives(spark, export):
    folder, arrive = export
    jobs.stream_content_views(spark, folder)
    progress = os.path.join(jobs.warehouse(spark, folder, "streams").store.root, "_checkpoints", "content_views", "commits")
    first = {name for name in os.listdir(progress) if name.isdigit()}
    arrive(21)
    result = jobs.stream_content_views(spark, folder)
    assert first < {name for name in os.listdir(progress) if name.isdigit()}
    expected = live.view_counts(jobs.inputs(spark, folder).events())
    assert result.count() == expected.count() > 0
    assert result.select(*expected.columns).exceptAll(expected).isEmpty()


def test_a_new_file_is_read_in_full_once(spark, export, monkeypatch):
    folder, arrive = export
    jobs.land_raw_events(spark, folder)
    plans = []
    contents = landing._contents
    monkeypatch.setattr(landing, "_contents", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or contents(rows))
    arrive(21)
    landed = jobs.land_raw_events(spark, folder)
    assert landed.where("event_date = '20261221'").count() == spark.read.parquet(os.path.join(folder, "raw_events.parquet", "day-21.parquet")).count()
    # The sums of a new day come from the hashes that were landed with it: no row is read and hashed again.
    assert len(plans) == 1 and "xxhash64" not in plans[0]
    shutil.copy(os.path.join(folder, "raw_events.parquet", "day-21.parquet"), os.path.join(folder, "raw_events.parquet", "again-21.parquet"))
    jobs.land_raw_events(spark, folder)
    assert len(plans) == 2 and "xxhash64" in plans[1]


def test_a_delivery_leaves_older_history_and_survives_a_stop(spark, export, monkeypatch):
    folder, arrive = export
    wh = fresh(spark, folder, "stepwise")
    wh.take_delivery("2026-12-20")
    before = content(wh.fact("v2"))
    old = os.path.join(folder, "raw_events.parquet", "day-13.parquet")
    shutil.copy(old, old.replace("day-13", "late-13"))
    recent = os.path.join(folder, "raw_events.parquet", "day-18.parquet")
    shutil.copy(recent, recent.replace("day-18", "late-18"))
    arrive(21)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "refresh_video_mart", stopped)
        with pytest.raises(RuntimeError):
            wh.take_delivery("2026-12-21")
    again = fresh(spark, folder, "stepwise")
    for _ in range(2):
        again.take_delivery("2026-12-21")
        report = {r.event_day.day: tuple(r)[1:] for r in again.delivery_report().collect()}
    rows = {day: wh.events().where(f"event_date = '202612{day}'").count() for day in (13, 18, 21)}
    counted = {day: again.fact("v2").where(F.col("event_date") == D(2026, 12, day)).agg(F.sum("total_views")).first()[0] for day in (13, 18)}
    once = {day: sum(row[-2] for row in before if row[0] == D(2026, 12, day)) for day in (13, 18)}
    assert [report[day][0] for day in (13, 18, 20, 21)] == [2, 2, 1, 1] and report[13][1] == rows[13]
    assert counted[13] == once[13] == report[13][2] and counted[18] == 2 * once[18] == report[18][2]
    assert [row for row in content(again.fact("v2")) if row[0] < D(2026, 12, 16)] == [row for row in before if row[0] < D(2026, 12, 16)]
    both = [again.fact("video"), again.store.read("video_mart")]
    assert len({df.agg(F.sum("total_video_plays")).first()[0] for df in both}) == 1
