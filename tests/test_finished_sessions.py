"""Sessions delivered by the stream, over events made up for the test."""

import datetime as dt
import os

from builders import app_event, event, events_df
from pyspark.sql import functions as F

from newsdesk.streaming import live, sessions

# 2026-12-10 00:30 in the reporting zone, still the 9th in UTC.
NIGHT = int(dt.datetime(2026, 12, 9, 22, 30, tzinfo=dt.timezone.utc).timestamp())
NOON = NIGHT + 11 * 3600 + 1800

DAYS = {
    10: [event("20261210", 5, user="u", params={"ga_session_id": NIGHT, "item_id": 1}),
         event("20261210", 5, user="u", params={"ga_session_id": NIGHT, "item_id": 1}),
         event("20261210", 9, user="u", params={"ga_session_id": NIGHT}),
         app_event("20261210", 7, user="u", params={"ga_session_id": NIGHT, "item_id": 4}),
         event("20261210", 8, user="", params={"ga_session_id": NIGHT}),
         event("20261210", 8, user=None, params={"ga_session_id": NIGHT}),
         event("20261210", 8, user="v"),
         event("20261210", 8, user="x", host="demo.invalid", params={"ga_session_id": NIGHT}),
         event("20261210", 8, user="w", params={"ga_session_id": 9 * 10 ** 18})],
    11: [event("20261211", 20, user="u", params={"ga_session_id": NIGHT, "item_id": 2}),
         event("20261211", 21, user="v", params={"ga_session_id": NOON + 86400})],
    # No view comes on the 12th, but any event ends the sessions of the 10th.
    12: [event("20261212", 30, name="scroll", user=None),
         event("20261212", 31, user="u", params={"ga_session_id": NIGHT, "item_id": 3}),
         event("20269999", 32, user="u", params={"ga_session_id": NIGHT})],
    13: [event("20261213", 40, name="scroll", user="q")],
}
OF_THE_10TH = [("Main_App", "u", NIGHT, dt.date(2026, 12, 10), 1, 1, 7, 7), ("Web", "u", NIGHT, dt.date(2026, 12, 10), 4, 2, 5, 20)]
OF_THE_11TH = [("Web", "v", NOON + 86400, dt.date(2026, 12, 11), 1, 0, 21, 21)]


def test_each_session_is_delivered_once_when_it_is_over(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")

    def after(*days):
        """What is delivered once the given days have arrived and the stream was started again."""
        for day in days:
            events_df(spark, DAYS[day]).coalesce(1).write.mode("append").parquet(feed)
        for name, rows in (("stray", sessions.stray_views), ("over", sessions.finished_sessions)):
            sessions.deliver(rows(live.read_event_stream(spark, feed, 1)), f"{out}/{name}", f"{out}/_{name}")
        return sorted(map(tuple, spark.read.schema(sessions.FINISHED_SESSIONS).parquet(f"{out}/over").collect()))

    assert after(10, 11) == []
    assert after(12) == OF_THE_10TH
    assert after() == OF_THE_10TH
    assert after(13) == sorted(OF_THE_10TH + OF_THE_11TH)
    stray = spark.read.schema(sessions.STRAY_VIEWS).parquet(f"{out}/stray")
    assert sorted(map(tuple, stray.select("user_pseudo_id", F.dayofmonth("event_date"), "item_id").collect())) == [("u", 12, "3"), ("w", 10, None)]


def test_all_days_in_one_batch_give_the_same_sessions(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    events_df(spark, [row for day in (13, 11, 10, 12) for row in DAYS[day]]).write.parquet(feed)
    sessions.deliver(sessions.finished_sessions(live.read_event_stream(spark, feed)), out, out + "-progress")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(OF_THE_10TH + OF_THE_11TH)
