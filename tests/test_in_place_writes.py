"""Rows that already lie together by date are written without another shuffle."""

from builders import day, event, events_df, fact_df
from newsdesk.plans.content import regroup
from newsdesk.plans.marts import content_mart
from newsdesk.sources import landing, schemas
from newsdesk.sources.landing import land_raw_events, landed_events
from newsdesk.sources.tables import TableStore
from pyspark.sql import functions as F

DAYS = [f"202612{day:02d}" for day in range(1, 9)]


def landed(spark, folder, files):
    """How an export of these files was landed: whether in place, and the landed rows."""
    for rows in files:
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/export")
    store, calls = TableStore(spark, f"{folder}/tables"), []
    write = store.overwrite_partitions
    store.overwrite_partitions = lambda table, df, in_place=False: (calls.append(in_place), write(table, df, in_place))
    land_raw_events(spark, f"{folder}/export", store)
    return calls, sorted((r.event_day.strftime("%Y%m%d"), r.user_pseudo_id) for r in landed_events(store).collect())


def test_days_in_few_files_land_without_a_shuffle_and_scattered_days_with_one(spark, scratch_dir):
    ordered = [[event(day=day, user=f"u{k}") for day in DAYS[n:n + 2] for k in range(3)] for n in range(0, 8, 2)]
    scattered = [[event(day=day, user=f"u{k}") for day in DAYS] for k in range(6)]
    in_order, apart = landed(spark, f"{scratch_dir}/ordered", ordered), landed(spark, f"{scratch_dir}/scattered", scattered)
    assert in_order == ([True], [(day, f"u{k}") for day in DAYS for k in range(3)])
    assert apart == ([False], [(day, f"u{k}") for day in DAYS for k in range(6)])


def test_only_files_with_a_little_of_many_days_are_shuffled(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_A_FILE", 3)
    # Six groups of files, each in the order of its days, and one file with a late row of every day.
    ordered = [[event(day=day, user=f"u{k}-{n}") for day in DAYS[half:half + 4] for n in range(3)] for k in range(6) for half in (0, 4)]
    late = [event(day=day, user="late") for day in DAYS]
    plans, write = [], TableStore._prepared
    monkeypatch.setattr(TableStore, "_prepared", lambda *args: plans.append(write(*args)) or plans[-1])
    in_place, rows = landed(spark, f"{scratch_dir}/groups", [*ordered, late])
    assert in_place == [True]
    assert rows == sorted([(day, f"u{k}-{n}") for day in DAYS for k in range(6) for n in range(3)] + [(day, "late") for day in DAYS])
    moved = [df for df in plans if "row_hash" in df.columns][0]._jdf.queryExecution().optimizedPlan().toString()
    assert moved.count("RebalancePartitions") == 1 and moved.count("Relation ") == 2


def test_a_file_with_late_rows_keeps_its_own_day_out_of_the_shuffle(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_A_FILE", 3)
    ordered = [[event(day=day, user=f"u{k}-{n}") for day in DAYS[half:half + 4] for n in range(3)] for k in range(6) for half in (0, 4)]
    last = [event(day=day, user="late") for day in DAYS] + [event(day="20261209", user=f"own-{n}") for n in range(5)]
    plans, write = [], TableStore._prepared
    monkeypatch.setattr(TableStore, "_prepared", lambda *args: plans.append(write(*args)) or plans[-1])
    in_place, rows = landed(spark, f"{scratch_dir}/groups", [*ordered, last])
    assert in_place == [True] and len(rows) == 6 * 8 * 3 + 8 + 5
    moved = [df for df in plans if "row_hash" in df.columns][0]._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert len(moved) == 2 and "20261208" in moved[1] and "20261209" not in moved[1]


def test_one_shuffle_groups_rows_and_brings_dates_together(spark):
    views = (spark.range(600).select(F.expr("date_add(DATE'2026-12-01', CAST(id % 5 AS INT))").alias("event_date"),
                                     F.expr("IF(id % 3 = 0, NULL, id % 7)").alias("item_id"), F.lit(1).alias("total_views"),
                                     F.col("id").cast("string").alias("user"))
             .groupBy("event_date", "item_id", "user").agg(F.sum("total_views").alias("total_views"), F.hll_sketch_agg("user", 15).alias("users_sketch"))
             .withColumn("sessions_sketch", F.col("users_sketch")).localCheckpoint())
    dims = ("event_date", "item_id")
    dealt = regroup(views, dims, day_parts=2)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    tasks = dealt.select("event_date", F.spark_partition_id().alias("task")).distinct().groupBy("event_date").count()
    assert tasks.agg(F.max("count")).first()[0] <= 2

    def answers(df):
        return {(r[0], r[1]): tuple(r[2:]) for r in df.select(*dims, "total_views", F.hll_sketch_estimate("users_sketch")).collect()}

    assert answers(dealt) == answers(regroup(views, dims)) and len(answers(dealt)) == dealt.count()


def test_the_content_mart_is_made_without_a_shuffle_of_the_fact(spark):
    fact = fact_df(spark, schemas.CONTENT_DAILY, [dict(event_date=day(f"2026-12-0{k}"), item_author_provider=" Dana ", vertical_name="news", total_views=k, users=[f"u{k}"])
                                                  for k in (1, 2)]).localCheckpoint()
    # Made up for the test: an author listed twice in the same way, and once in another section.
    authors = spark.createDataFrame([("Dana", "news", "2"), ("Dana ", "news", "2"), ("Dana", "sport", "2")], schemas.AUTHORS)
    mart = content_mart(fact, authors, spark.createDataFrame([], schemas.EDITORS))
    rows = sorted((r.event_date.day, r.author_main_section, r.total_views) for r in mart.select("event_date", "author_main_section", "total_views").collect())
    assert rows == [(1, "news", 2), (1, "sport", 1), (2, "news", 4), (2, "sport", 2)]
    moved = [line for line in mart._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert not any("event_date" in line for line in moved)
