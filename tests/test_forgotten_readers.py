"""Erasing readers, over events made up for the test."""

import datetime as dt
import os

from builders import app_event, event, events_df
from pyspark.sql import functions as F

from newsdesk.functions.dates import spans
from newsdesk.sources.landing import LANDED, QUARANTINE
from newsdesk.sources.tables import TableStore
from newsdesk.warehouse import CONTENT_MART, VIDEO_MART, Warehouse

D = dt.date
SINCE = D(2026, 12, 20)


def view(day, user, title, ts=1, **more):
    return event(day, ts, user=user, params={"item_id": 7, "item_title": title, "vertical_name": "news", "ga_session_id": 1}, **more)


STAYING = [
    view("20261201", "active", "first"), view("20261225", "active", "late"), view("20261210", None, "nobody"), view("20261210", "", "nobody"),
    app_event("20261202", user="both", params={"item_id": 7}), app_event("20261221", prop="sport", user="both", params={"item_id": 8}),
    event("20261212", name="Video", user="active", params={"item_id": 9}), view("2026", "only quarantined", "x"),
]
# The headline of the 14th also names the item on the days before it.
GOING = [view("20261214", "gone", "renamed", 99), view("20261205", "gone", "first"), event("20261212", name="Video", user="gone", params={"item_id": 9}),
         view("2026", "gone", "x"), app_event("20261219", prop="sport", user="gone too", params={"item_id": 8})]


def built(spark, folder, rows, rosters):
    events_df(spark, rows).coalesce(1).write.parquet(f"{folder}/raw_events")
    wh = Warehouse(spark, TableStore(spark, f"{folder}/tables"), f"{folder}/raw_events", *rosters)
    wh.take_delivery("2026-12-26")
    return wh


def content(wh):
    """All rows of the five tables, with estimates in place of sketches."""
    out = {}
    for name in (LANDED, QUARANTINE, "content_daily", "video_daily", CONTENT_MART, VIDEO_MART):
        rows = wh.store.read(name).drop("source_file")
        for column in [c for c, kind in rows.dtypes if kind == "binary"]:
            rows = rows.withColumn(column, F.hll_sketch_estimate(column))
        out[name] = sorted(map(repr, rows.collect()))
    return out


def test_tables_are_as_if_the_readers_had_never_come(spark, scratch_dir, data_root):
    rosters = [os.path.join(data_root, "sf0.001", f"{name}.parquet") for name in ("authors", "editors")]
    wh = built(spark, f"{scratch_dir}/all", STAYING + GOING, rosters)
    expected = content(built(spark, f"{scratch_dir}/staying", STAYING, rosters))
    assert content(wh) != expected
    untouched = wh.fact("v2").where(F.col("event_date") >= F.lit(SINCE)).inputFiles()

    # Stopped before the landed rows are gone, and started again.
    kept_rows = wh.store.overwrite_partitions
    wh.store.overwrite_partitions = lambda *_: (_ for _ in ()).throw(InterruptedError)
    try:
        wh.forget_readers(SINCE)
    except InterruptedError:
        pass
    wh.store.overwrite_partitions = kept_rows
    for _ in range(2):
        wh.forget_readers(SINCE)
        assert content(wh) == expected
    assert wh.fact("v2").where(F.col("event_date") >= F.lit(SINCE)).inputFiles() == untouched

    report = {r["event_day"]: tuple(r)[1:] for r in wh.erasure_report().collect()}
    assert report[D(2026, 12, 14)] == (1, 0, 0, 0, 0, 0, 0)
    assert report[D(2026, 12, 12)] == (1, 1, 0, 0, 1, 0, 1)
    assert report[D(2026, 12, 10)] == (0, 2, 2, 0, 0, 2, 0)
    assert report[D(2026, 12, 25)] == (0, 1, 1, 1, 0, 1, 0)


def test_facts_are_counted_again_without_joining_events_to_readers_each_time(spark, scratch_dir, data_root, monkeypatch):
    rosters = [os.path.join(data_root, "sf0.001", f"{name}.parquet") for name in ("authors", "editors")]
    wh, plans = built(spark, scratch_dir, STAYING + GOING, rosters), []
    monkeypatch.setattr(wh, "_recount", lambda kind, mart, days, events: plans.append(events._jdf.queryExecution().optimizedPlan().toString()))
    wh.forget_readers(SINCE)
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)


def test_spans_join_consecutive_days():
    days = [D(2026, 1, k) for k in (9, 1, 2, 3, 3, 4, 7)]
    assert spans(days, 3) == [(D(2026, 1, 1), D(2026, 1, 3)), (D(2026, 1, 4),) * 2, (D(2026, 1, 7),) * 2, (D(2026, 1, 9),) * 2]
    assert spans([], 3) == []
