"""Pages before a video, headlines over time, paths, and answers from daily summaries (all rows are made up for the tests)."""

import datetime as dt
import os

import numpy as np
import pytest
from builders import app_event, event, events_df

from newsdesk.functions.dates import date_range
from newsdesk.operators.asof import with_latest
from newsdesk.operators.extract import content_views, video_plays
from newsdesk.plans import journeys, peaks, summaries
from newsdesk.sources.raw_events import event_day
from newsdesk.sources.tables import TableStore
from newsdesk.warehouse import Warehouse

ITEM = "https://news.example.com/item/"
HOUR = 3_600_000_000
FIRST = 1_764_590_400_000_000  # 2025-12-01 12:00 UTC


def views(spark, rows):
    return content_views(dated(spark, rows))


def dated(spark, rows):
    return events_df(spark, rows).withColumn("event_day", event_day())


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("slice_micros", [1, 7, 100, 10_000])
def test_latest_earlier_row_matches_brute_force(spark, slice_micros):
    pick = np.random.default_rng(slice_micros)
    facts = [(f"k{pick.integers(4)}", int(pick.integers(300)), (None if pick.random() < 0.2 else int(pick.integers(9)),)) for _ in range(200)]
    asked = [(k, f"k{pick.integers(5)}", int(pick.integers(-20, 400))) for k in range(300)]
    got = with_latest(spark.createDataFrame(asked, "id long, key string, at long"),
                      spark.createDataFrame(facts, "key string, at long, fact struct<v:long>"), "key", "at", "fact", slice_micros)
    expected = set()
    for number, key, at in asked:
        known = [(time, value is not None, value or 0, value) for own, time, (value,) in facts if own == key and time <= at]
        expected.add((number, key, at, (max(known)[3],) if known else None))
    assert {(r.id, r.key, r.at, r.fact and tuple(r.fact)) for r in got.collect()} == expected


def test_plays_are_credited_to_the_page_before(spark):
    def play(ts, user="u1", day="20251202"):
        return event(day, ts, "Video", user=user, params={"item_id": "v"})

    page = {"page_location": ITEM + "1", "item_id": "1"}
    given = dated(spark, [
        event("20251201", FIRST, params=page), event("20251202", FIRST + 9 * HOUR, params=page | {"item_id": "2"}), event("20251202", FIRST + 9 * HOUR, params=page),
        play(FIRST + HOUR), play(FIRST + 9 * HOUR), play(FIRST + 50 * HOUR), play(FIRST + 50 * HOUR), play(FIRST - 1), play(FIRST, None), play(FIRST, ""), play(FIRST, "u2"),
        app_event("20251202", FIRST + 8 * HOUR, user="u1", params={"item_id": "9", "item_type": "article"})])
    assert rows(journeys.video_sources(video_plays(given), content_views(given))) == {
        ("v", "item", "1", 1, 0, 1), ("v", "item", "2", 3, 3, 1), ("v", None, None, 4, 0, 2)}


def test_headlines_have_intervals(spark):
    def view(ts, title=None, item="1", day="20251201"):
        return event(day, ts, params={"item_id": item} | ({"item_title": title} if title is not None else {}))

    given = [view(FIRST, "A"), view(FIRST, "A"), view(FIRST + 3 * HOUR, "A"), view(FIRST + 3 * HOUR + 5, "B", " 1 "), view(FIRST + 3 * HOUR + 5, "AB"),
             view(FIRST + 4 * HOUR, "A"), view(FIRST - HOUR), view(FIRST + 3 * HOUR + 6, ""), view(FIRST + 90 * HOUR, "wrong clock"), view(FIRST, item="2"),
             app_event("20251201", FIRST + 3 * HOUR + 7, params={"item_id": "1"}), app_event("20251201", FIRST, params={"item_id": "3"})]
    assert rows(journeys.title_history(views(spark, given))) == {
        ("1", 1, "A", FIRST, FIRST + 3 * HOUR + 5, 4, 0), ("1", 2, "B", FIRST + 3 * HOUR + 5, FIRST + 4 * HOUR, 4, 1), ("1", 3, "A", FIRST + 4 * HOUR, None, 2, 0)}


def test_paths_join_stops_of_a_day(spark):
    def walk(user, sections, day="20251201"):
        return [event(day, ts, user=user, params={"vertical_name": s} if s else {}) for ts, s in enumerate(sections)]

    given = walk("a", ["news", "news", "", "fun", "news", "fun", "fun"]) + walk("b", ["news", "fun", "sport"]) + walk("b", ["news", "fun"], "20251202") + walk(None, ["fun", "sport"])
    assert rows(journeys.reading_paths(views(spark, given))) == {("Web", "news", "fun", None, 3, 2)}
    assert ("Web", "fun", "news", "fun", 1, 1) in rows(journeys.reading_paths(views(spark, given), least_readers=1))


def test_overlap_of_sections_in_any_period(spark):
    seen = [("news", user, "20251201") for user in range(3_000)] + [("fun", user, "20251202") for user in range(2_000, 7_000)] + [("sport", 1, "20251209"), ("fun", 1, "20251209")]
    stored = summaries.section_readers(views(spark, [event(day, user=f"u{user}", params={"vertical_name": s, "page_location": ITEM + "1"}) for s, user, day in seen]))
    assert stored.count() == 4
    got = summaries.section_overlap(stored, {"first": date_range("2025-12-01", "2025-12-02"), "all": date_range("2025-12-01", "2025-12-31")})
    exact = {("first", "fun", "news"): (5_000, 3_000, 1_000), ("all", "fun", "news"): (5_001, 3_000, 1_001), ("all", "fun", "sport"): (5_001, 1, 1), ("all", "news", "sport"): (3_000, 1, 1)}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert found.keys() == exact.keys() and all(abs(a - b) <= 0.03 * 7_000 for key in exact for a, b in zip(found[key], exact[key]))


def test_session_quantiles_come_from_daily_sketches(spark):
    def view(user, msec, day):
        return event(day, user=f"u{user}", params={"ga_session_id": 1, "page_location": ITEM + "1"} | ({"engagement_time_msec": msec} if msec else {}))

    days = ["20251130", "20251201", "20251207"]
    given = [view(k, k, days[k % 3]) for k in range(1, 3_001)] + [view(k, 10_000, days[k % 3]) for k in range(1, 3_001, 2)] + [view(9_999, None, days[0])]
    stored = summaries.session_lengths(views(spark, given))
    assert {r.event_date.isoformat(): r.sessions for r in stored.collect()} == {"2025-11-30": 1_000, "2025-12-01": 1_000, "2025-12-07": 1_000}
    got = {(r.grain, r.period_start.isoformat()): r for r in summaries.length_quantiles(stored).collect()}
    assert {key: r.sessions for key, r in got.items()} == {
        ("week", "2025-11-24"): 1_000, ("week", "2025-12-01"): 2_000, ("month", "2025-11-01"): 1_000, ("month", "2025-12-01"): 2_000}
    lengths = sorted(k + 10_000 * (k % 2) for k in range(1, 3_001) if k % 3)
    month = got["month", "2025-12-01"]
    for value, share in ((month.median_msec, 0.5), (month.p90_msec, 0.9)):
        assert value in lengths and abs(lengths.index(value) / len(lengths) - share) < 0.02


def test_unusual_days_stand_out_from_their_weekday(spark):
    start, values = dt.date(2025, 9, 1), {}
    for k in range(80):
        values[start + dt.timedelta(days=k)] = 1_000 + k % 3 if k % 7 < 5 else 100
    values[start + dt.timedelta(days=60)], values[start + dt.timedelta(days=66)] = 5_000, 0
    mart = spark.createDataFrame([(None, day, n // 2) for day, n in values.items() if n] + [(None, day, n - n // 2) for day, n in values.items() if n],
                                 "vertical_name string, event_date date, total_views long")
    got = {r.event_date: r for r in peaks.unusual_days(mart, start + dt.timedelta(days=81)).collect()}
    assert sorted(got) == [start + dt.timedelta(days=k) for k in range(56, 82)]
    odd = {(day - start).days: r.verdict for day, r in got.items() if r.verdict != "usual"}
    assert odd == {60: "high", 66: "low", 80: "low", 81: "low"}
    assert got[start + dt.timedelta(days=62)].expected_views == 100 and got[start + dt.timedelta(days=63)].views == 1_000


def test_a_new_day_is_summarised_alone(spark, scratch_dir):
    def arrive(*days):
        for day in days:
            events_df(spark, [event(day, user=f"u{k}", params={"vertical_name": "news", "page_location": ITEM + "1"}) for k in range(3)]).coalesce(1).write.parquet(
                os.path.join(scratch_dir, "raw_events.parquet", f"day={day}"))

    asked = []

    def made(given):
        asked.append(sorted(r[0].day for r in given.select("event_date").distinct().collect()))
        return summaries.section_readers(given)

    arrive("20251201", "20251202")
    wh = Warehouse(spark, TableStore(spark, os.path.join(scratch_dir, "tables")), os.path.join(scratch_dir, "raw_events.parquet"))
    for last in ("2025-12-02", "2025-12-02"):
        wh.land()
        assert wh.daily_table("section_readers", summaries.SECTION_READERS, made, last).count() == 2
    arrive("20251203")
    wh.land()
    assert wh.daily_table("section_readers", summaries.SECTION_READERS, made, "2025-12-03").count() == 3
    assert asked == [[1, 2], [3]]
