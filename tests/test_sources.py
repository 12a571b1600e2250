"""Landing with quarantine, and the CSV export round trip."""

import os

from builders import event
from pyspark.sql import functions as F

from newsdesk.sources import export, landing, schemas
from newsdesk.sources.tables import TableStore


def test_landing_quarantines_bad_rows_and_does_not_duplicate(spark, scratch_dir):
    rows = [event(day="20261230", ts=1), event(day="20261230", ts=1), event(day="20261231", ts=2),
            event(day="20260231", ts=3), event(day="2026123", ts=4), event(day="20261231", ts=5, prop=None)]
    src = os.path.join(scratch_dir, "export")
    spark.createDataFrame(rows, schemas.RAW_EVENTS).write.parquet(src)
    store = TableStore(spark, os.path.join(scratch_dir, "landed"))
    landed = landing.land_raw_events(spark, src, store)
    assert landed.columns == schemas.LANDED_EVENTS.fieldNames()
    assert landed.count() == 3
    reasons = {r["event_date"]: r["reason"] for r in store.read(landing.QUARANTINE).collect()}
    assert set(reasons) == {"20260231", "2026123", "20261231"}
    assert reasons["20261231"] == "property is NULL"
    again = landing.land_raw_events(spark, src, store)
    assert again.count() == 3
    assert store.read(landing.QUARANTINE).count() == 3
    first = landed.where(F.col("event_timestamp") == 2).first()
    assert first["event_day"].isoformat() == "2026-12-31" and first["event_params"] == []


def test_csv_export_round_trip(spark, scratch_dir):
    # made-up section names chosen to need quoting
    rows = [("news, local", "item", 3, 2, 2), ('say "hi"', "item", 1, 1, 1), ("two\nlines", "other", 5, 4, 4),
            ("חדשות", "homepage", 7, 6, 6), (None, "section_page", 9, 8, 8)]
    schema = "vertical_name string, page_type string, total_views bigint, unique_users bigint, sessions bigint"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out")
    export.export_csv(df.repartition(2), path)
    export.export_csv(df, path)  # a second export replaces the first
    back = export.read_csv_export(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    headers = [open(os.path.join(path, f), encoding="utf-8").readline().strip() for f in parts]
    assert set(headers) == {"vertical_name,page_type,total_views,unique_users,sessions"}
