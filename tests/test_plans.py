"""Physical plan checks: pruning reaches the scans, and nothing runs as Python or pairs all rows."""

import datetime as dt

from pyspark.sql import types as T

from builders import event, events_df
from newsdesk import jobs
from newsdesk.operators.extract import content_views
from newsdesk.plans.affinity import article_readers
from newsdesk.plans.content import aggregate_views, content_fact
from newsdesk.plans.summaries import section_readers
from newsdesk.plans.video import video_fact
from newsdesk.sources import schemas
from newsdesk.sources.raw_events import event_day

AS_OF = dt.date(2026, 12, 31)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def formatted(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


def test_fact_plan_prunes_scan_and_stays_in_the_jvm(spark, sf001):
    events = jobs.inputs(spark, sf001).events()
    text = formatted(content_fact(events, AS_OF, AS_OF))
    assert "PartitionFilters: [isnotnull(event_day" in text
    assert "PushedFilters" in text and "event_name" in text
    assert not any(word in text for word in FORBIDDEN)
    agg = formatted(aggregate_views(events, AS_OF, AS_OF))
    assert "ObjectHashAggregate" in agg and "SortAggregate" not in agg
    assert "event_timestamp" in agg and "ReadSchema" in agg


def test_mart_questions_prune_dates(spark, sf001):
    for question in (jobs.audience_by_section, jobs.top_articles_per_section, jobs.video_by_provider):
        text = formatted(question(spark, sf001, AS_OF))
        assert "PartitionFilters: [isnotnull(event_date" in text, question.__name__
        assert not any(word in text for word in FORBIDDEN), question.__name__


def test_marts_hold_sketches_and_answers_hold_counts(spark, sf001):
    mart = jobs.content_mart_rebuild(spark, sf001, AS_OF)
    assert mart.schema["users_sketch"].dataType == T.BinaryType()
    answer = jobs.audience_by_platform(spark, sf001, AS_OF)
    assert answer.schema["unique_users"].dataType == T.LongType()
    assert [f.name for f in mart.schema.fields] == schemas.CONTENT_MART.fieldNames()


def test_article_views_look_parameters_up_once(spark):
    views = content_views(events_df(spark, [event()]).withColumn("event_day", event_day()))
    for rows in (section_readers(views), article_readers(views)):
        # Eight parameters make a page type, and the filters read two or three of them.
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("array_position") <= 16


def test_item_metadata_is_not_copied_to_every_run(spark):
    # Made up for the test: a headline that changes while several runs still cover its first day.
    rows = [event(f"202612{day:02d}", day, name=name, user="u", params={"item_id": 7, "item_title": f"title {day}"})
            for day in (1, 6, 8, 20, 22, 27) for name in ("page_view", "Video")]
    for fact in (content_fact, video_fact):
        left = fact(events_df(spark, rows), dt.date(2026, 12, 6), dt.date(2026, 12, 27))
        assert "Generate" not in left._jdf.queryExecution().optimizedPlan().toString()
        titles = {r.event_date.day: r.item_title for r in left.select("event_date", "item_title").collect()}
        assert titles == {1: "title 6", 6: "title 8", 8: "title 8", 20: "title 22", 22: "title 27", 27: "title 27"}
