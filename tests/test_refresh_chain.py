"""Mart window refreshes and the order of the morning sequence."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsdesk.sources.tables import TableStore
from newsdesk.warehouse import Warehouse

D = dt.date
WINDOW = (D(2026, 12, 26), D(2026, 12, 31))


def warehouse(spark, scratch_dir, sf001, name):
    return Warehouse(spark, TableStore(spark, os.path.join(scratch_dir, name)),
                     os.path.join(sf001, "raw_events.parquet"), os.path.join(sf001, "authors.parquet"),
                     os.path.join(sf001, "editors.parquet"), batch_days=40)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_refresh_equals_rebuild_in_window_and_keeps_older_dates(spark, scratch_dir, sf001):
    wh = warehouse(spark, scratch_dir, sf001, "wh")
    wh.backfill("v2", "2026-11-25", "2026-12-30")
    before = wh.rebuild_content_mart("2026-12-30")
    cols = [c for c in before.columns if not c.endswith("_sketch")]
    old_rows = rows(before.where(F.col("event_date") < F.lit(WINDOW[0])), cols)
    wh.run("v2", "2026-12-31")
    after = wh.refresh_content_mart("2026-12-31")
    assert rows(after.where(F.col("event_date") < F.lit(WINDOW[0])), cols) == old_rows
    rebuilt = wh._content_mart_rows(wh.fact("v2"))
    in_window = F.col("event_date").between(F.lit(WINDOW[0]), F.lit(WINDOW[1]))
    assert rows(after.where(in_window), cols) == rows(rebuilt.where(in_window), cols)
    assert {r[0] for r in after.where(in_window).select("event_date").distinct().collect()} <= \
        {r[0] for r in wh.fact("v2").where(in_window).select("event_date").distinct().collect()}


class Broken(Exception):
    pass


def test_failed_step_stops_the_chain(spark, scratch_dir, sf001, monkeypatch):
    wh = warehouse(spark, scratch_dir, sf001, "chain")
    wh.backfill("v2", "2026-12-20", "2026-12-30")
    wh.backfill("video", "2026-12-20", "2026-12-30")
    wh.rebuild_content_mart("2026-12-30")
    wh.rebuild_video_mart("2026-12-30")

    def broken(self, as_of):
        raise Broken()

    monkeypatch.setattr(Warehouse, "refresh_content_mart", broken)
    with pytest.raises(Broken):
        wh.refresh_chain("2026-12-31")
    assert wh.store.last_run("content_daily") == D(2026, 12, 31)
    assert wh.store.last_run("video_daily") == D(2026, 12, 31)
    assert wh.store.last_run("video_mart") == D(2026, 12, 30)
