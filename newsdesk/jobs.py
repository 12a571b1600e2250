"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and a folder holding ``raw_events.parquet``
(the event export), ``authors.parquet`` and ``editors.parquet`` (the staff
rosters), runs one piece of the daily processing or answers one business
question, and returns a DataFrame. ``as_of`` is the run date; by default it
is the latest event date in the export, so "yesterday" is the last complete
day.

Stored tables (facts, marts, landed events, stream results) live in a
``Warehouse`` under ``spark.newsdesk.tables`` (else ``spark.checkpoint.dir``),
in a folder named after the inputs' paths and the rules in force. All jobs and
sessions share it. When the export grows, only its new and changed days are
landed and only the runs from the first of them on are made; every other
question reads the stored marts.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, PLATFORM_WEB, RULES_VERSION, V1, V2
from newsdesk.functions import dates, sketches
from newsdesk.functions.dates import as_date
from newsdesk.operators import classify
from newsdesk.operators.dictionary import item_dictionary as build_item_dictionary
from newsdesk.operators.dictionary import video_dictionary as build_video_dictionary
from newsdesk.operators.extract import app_screen_views, content_views, video_plays, web_page_views
from newsdesk.plans import accuracy, affinity, audits, journeys, marts, metrics, peaks, readership, reports, summaries
from newsdesk.plans.content import classified_views, content_fact
from newsdesk.plans.video import windowed_plays
from newsdesk.sources import export, schemas
from newsdesk.sources.raw_events import event_day, read_raw_events, window_events
from newsdesk.sources.tables import TableStore, files_state, is_folder, qualified, shared_root
from newsdesk.streaming import live, sessions
from newsdesk.warehouse import CONTENT_MART, VIDEO_MART, Warehouse

_WAREHOUSES: dict[tuple[int, str], Warehouse] = {}
_LAST_DAYS: dict[str, dt.date] = {}


def input_paths(data_dir: str) -> tuple[str, str, str]:
    """The event export and the two rosters inside an input folder."""
    base = data_dir.rstrip("/")
    return f"{base}/raw_events.parquet", f"{base}/authors.parquet", f"{base}/editors.parquet"


def warehouse(spark: SparkSession, data_dir: str, purpose: str = "main") -> Warehouse:
    """The warehouse of ``data_dir``'s inputs; ``purpose`` keeps independent states apart."""
    paths = input_paths(data_dir)
    made_from = [qualified(spark, path) for path in paths] + [RULES_VERSION, DEFAULT, V1, V2]
    key = hashlib.sha1(repr(made_from).encode()).hexdigest()[:16]
    root = f"{shared_root(spark)}/newsdesk/{key}/{purpose}"
    if (id(spark), root) not in _WAREHOUSES:
        _WAREHOUSES[id(spark), root] = Warehouse(spark, TableStore(spark, root), *paths)
    return _WAREHOUSES[id(spark), root]


def run_date(spark: SparkSession, data_dir: str, as_of=None) -> dt.date:
    """``as_of`` as a date, or the latest event date of the export."""
    if as_of is not None:
        return as_date(as_of)
    state = files_state(spark, input_paths(data_dir)[0])
    if state not in _LAST_DAYS:
        _LAST_DAYS[state] = warehouse(spark, data_dir).event_span()[1]
    return _LAST_DAYS[state]


def inputs(spark: SparkSession, data_dir: str) -> Warehouse:
    """The shared warehouse with its landed copy of ``data_dir``'s export brought up to date."""
    wh = warehouse(spark, data_dir)
    wh.land()
    return wh


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events for a job over one window: nothing is landed for it, but an up-to-date landed copy is used."""
    return warehouse(spark, data_dir).events()


def _window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dates.refresh_window(as_of, DEFAULT.lookback_days)


def _content_mart(spark, data_dir, as_of=None) -> tuple[DataFrame, dt.date]:
    t = run_date(spark, data_dir, as_of)
    return inputs(spark, data_dir).content_mart_at(t), t


def _video_mart(spark, data_dir, as_of=None) -> tuple[DataFrame, dt.date]:
    t = run_date(spark, data_dir, as_of)
    return inputs(spark, data_dir).video_mart_at(t), t


def _fact(spark, data_dir, kind: str, as_of=None) -> DataFrame:
    return inputs(spark, data_dir).fact_at(kind, run_date(spark, data_dir, as_of))


def _section_views(spark, data_dir, as_of=None) -> tuple[DataFrame, dt.date]:
    t = run_date(spark, data_dir, as_of)
    return marts.section_views(_fact(spark, data_dir, "v2", t)), t


# -- extraction and classification (one refresh window, per event) -------------

def web_page_views_extract(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Counted web page views of the refresh window with parameters as typed columns."""
    t = run_date(spark, data_dir, as_of)
    lo, hi = _window(t)
    return web_page_views(window_events(_events(spark, data_dir), lo, hi, event_names=("page_view",)))


def item_dictionary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One metadata row per item from the window's counted web page views."""
    return build_item_dictionary(web_page_views_extract(spark, data_dir, as_of))


def video_dictionary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Title and author per video item from its latest event date in the window."""
    t = run_date(spark, data_dir, as_of)
    lo, hi = _window(t)
    return build_video_dictionary(windowed_plays(_events(spark, data_dir), lo, hi))


def classify_web_page_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each counted web page view of the window with its page type."""
    views = web_page_views_extract(spark, data_dir, as_of)
    # Only a campaign tag changes a page type, so the few tagged items are all that is joined.
    tags = (build_item_dictionary(views).where("tohash != ''")
            .select(F.col("item_id").alias("_item"), F.col("tohash").alias("_tag")))
    return (views.join(tags, views["item_id"] == tags["_item"], "left")
            .select("event_date", "event_timestamp", "user_pseudo_id", "hostname", "item_id", "vertical_name",
                    "page_location", classify.web_page_type("_tag").alias("page_type")))


def _app_views(spark, data_dir, as_of, prop):
    t = run_date(spark, data_dir, as_of)
    lo, hi = _window(t)
    return app_screen_views(window_events(_events(spark, data_dir), lo, hi, event_names=("screen_view",)), prop)


def classify_main_app_screen_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each main-app screen view of the window with its current page type."""
    views = _app_views(spark, data_dir, as_of, DEFAULT.main_property)
    return views.select("event_date", "event_timestamp", "user_pseudo_id", "ga_session_id", "item_id",
                        "item_type", "firebase_screen_class", "vertical_name", "tohash",
                        classify.main_app_type_v2().alias("page_type"))


def _sport_fill(views: DataFrame, parts: int = 64) -> DataFrame:
    """Replace each row's section with the greatest section of its item (NULL item is one group).

    Rows without an item may be a third of all, so they are dealt over ``parts`` join keys.
    """
    every, one = F.sequence(F.lit(0), F.lit(parts - 1)), F.array(F.lit(0))
    fill = (views.groupBy(F.col("item_id").alias("_item")).agg(F.max("vertical_name").alias("_fill"))
            .withColumn("_part", F.explode(F.when(F.col("_item").isNull(), every).otherwise(one))))
    part = F.when(views["item_id"].isNull(), F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(parts)).cast("int")).otherwise(0)
    return (views.join(fill, views["item_id"].eqNullSafe(fill["_item"]) & (part == fill["_part"]), "left")
            .withColumn("vertical_name", F.col("_fill")).drop("_item", "_fill", "_part"))


def classify_sport_app_screen_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each sport-app screen view of the window with its page type and the item's section."""
    views = _app_views(spark, data_dir, as_of, DEFAULT.sport_property)
    typed = views.withColumn("page_type", classify.sport_app_type_v2())
    return _sport_fill(typed).select("event_date", "event_timestamp", "user_pseudo_id", "ga_session_id",
                                     "item_id", "vertical_name", "page_type")


def classify_app_screen_views_v1(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Both apps' screen views of the window with first-version page types."""
    cols = ["platform", "event_date", "event_timestamp", "user_pseudo_id", "item_id", "vertical_name", "page_type"]
    main = (_app_views(spark, data_dir, as_of, DEFAULT.main_property)
            .withColumn("platform", F.lit("Main_App")).withColumn("page_type", classify.main_app_type_v1()))
    sport = (_app_views(spark, data_dir, as_of, DEFAULT.sport_property)
             .withColumn("platform", F.lit("Sport_App")).withColumn("page_type", classify.sport_app_type_v1()))
    return main.select(*cols).unionByName(_sport_fill(sport).select(*cols))


# -- facts -----------------------------------------------------------------------

def content_daily_v2_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One daily run of the content fact into its own table; returns the table."""
    t = run_date(spark, data_dir, as_of)
    return warehouse(spark, data_dir, f"single-run-{t.isoformat()}").run("v2", t)


def content_daily_v1_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One daily run of the first-version content fact (no device, host or traffic columns) into its own table."""
    t = run_date(spark, data_dir, as_of)
    return warehouse(spark, data_dir, f"single-run-{t.isoformat()}").run("v1", t)


def video_daily_run(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One daily run of the video fact into its own table; returns the table."""
    t = run_date(spark, data_dir, as_of)
    return warehouse(spark, data_dir, f"single-run-{t.isoformat()}").run("video", t)


def content_daily_v2_backfill(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The content fact after daily runs for every date from the export's first through ``as_of``."""
    return _fact(spark, data_dir, "v2", as_of)


def content_daily_v1_backfill(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The first-version content fact after daily runs from the export's first date through ``as_of``.

    This version keeps three months of history.
    """
    return _fact(spark, data_dir, "v1", as_of)


def video_daily_backfill(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The video fact after daily runs from the export's first date through ``as_of``."""
    return _fact(spark, data_dir, "video", as_of)


def top_web_articles_yesterday(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The most-viewed web articles of yesterday with unique users, from one daily content run."""
    t = run_date(spark, data_dir, as_of)
    y = t - dt.timedelta(days=1)
    rows = content_fact(_events(spark, data_dir), t, t).where(
        (F.col("platform") == PLATFORM_WEB) & (F.col("page_type") == classify.ITEM) & (F.col("event_date") == F.lit(y)))
    agg = rows.groupBy("item_id", "item_title").agg(F.sum("total_views").alias("total_views"),
                                                    sketches.estimate("users_sketch").alias("unique_users"))
    return metrics.top_k(agg, "total_views", "item_id", k).select(
        F.col("rank").cast("int").alias("rank"), "item_id", "item_title", "total_views", "unique_users").orderBy("rank")


def exact_unique_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Exact distinct users and sessions per date and platform over the refresh window."""
    t = run_date(spark, data_dir, as_of)
    lo, hi = _window(t)
    return accuracy.exact_users(classified_views(_events(spark, data_dir), lo, hi, DEFAULT, V2))


def sketch_accuracy_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Sketch estimates against exact counts per date and platform, flagged against the error bound."""
    t = run_date(spark, data_dir, as_of)
    lo, hi = _window(t)
    events = _events(spark, data_dir)
    return accuracy.accuracy_report(classified_views(events, lo, hi, DEFAULT, V2), content_fact(events, t, t))


def sketch_accuracy_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated against exact unique users per date and section over one daily run's window."""
    t = run_date(spark, data_dir, as_of)
    events = _events(spark, data_dir)
    return accuracy.accuracy_by(accuracy.event_level_views(events, t), content_fact(events, t, t),
                                ["event_date", "vertical_name"])


# -- marts and views -------------------------------------------------------------

def content_mart_rebuild(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The content mart rebuilt from the stored content fact.

    Excluded sections are dropped, staff attributes attached, and the brand
    byline's section relabelled last.
    """
    return _content_mart(spark, data_dir, as_of)[0]


def video_mart_rebuild(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The video mart rebuilt from the stored video fact, with the ad count summed out of the grain."""
    return _video_mart(spark, data_dir, as_of)[0]


def video_mart_weighted_ads(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Video mart grain with ads counted per play (ad count times plays)."""
    return marts.video_mart(_fact(spark, data_dir, "video", as_of), weighted=True)


def content_mart_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """From the state of the morning before: daily content run, then the mart's window refresh.

    If the stored history is already past the run date, it stays as it is and
    the mart of that date is returned.
    """
    t = run_date(spark, data_dir, as_of)
    wh = inputs(spark, data_dir)
    if wh.is_past("v2", t):
        return wh.content_mart_at(t)
    wh.prepare(CONTENT_MART, t)
    wh.run("v2", t)
    return wh.refresh_content_mart(t)


def video_mart_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """From the state of the morning before: daily video run, then the video mart's window refresh.

    If the stored history is already past the run date, it stays as it is and
    the mart of that date is returned.
    """
    t = run_date(spark, data_dir, as_of)
    wh = inputs(spark, data_dir)
    if wh.is_past("video", t):
        return wh.video_mart_at(t)
    wh.prepare(VIDEO_MART, t)
    wh.run("video", t)
    return wh.refresh_video_mart(t)


def daily_refresh_chain(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The morning sequence for one date; returns rows and totals per table and window date."""
    t = run_date(spark, data_dir, as_of)
    wh = inputs(spark, data_dir)
    if not (wh.is_past("v2", t) or wh.is_past("video", t)):
        wh.prepare(CONTENT_MART, t)
        wh.prepare(VIDEO_MART, t)
        wh.refresh_chain(t)
    return wh.window_summary(t)


def staff_mapping_view(spark: SparkSession, data_dir: str, as_of=None, view_name: str = "staff_mapping") -> DataFrame:
    """Publish observed byline/creator pairs with roster attributes as a named view."""
    wh = warehouse(spark, data_dir)
    mapping = marts.staff_mapping(_fact(spark, data_dir, "v2", as_of), wh.authors(), wh.editors())
    mapping.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def author_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily and monthly views, users and sessions per item and single co-author, from the first-version fact."""
    wh = warehouse(spark, data_dir)
    return reports.author_report(_fact(spark, data_dir, "v1", as_of), wh.editors())


def author_rolling_average(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each author's daily views over the last three weeks with a seven-calendar-day rolling average."""
    t = run_date(spark, data_dir, as_of)
    return reports.author_rolling_average(_fact(spark, data_dir, "v1", t), t)


def author_rolling_average_warm_up(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """As ``author_rolling_average``, but every shown average also counts the six days before the shown range."""
    t = run_date(spark, data_dir, as_of)
    return reports.author_rolling_average(_fact(spark, data_dir, "v1", t), t, warm_up=True)


def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export as a table partitioned by property and event day; bad rows are quarantined.

    Only new and changed days are written; nothing is appended twice.
    """
    return inputs(spark, data_dir).events()


def forget_inactive_readers(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Erase readers not seen for ``months`` from events, facts and marts; returns what was erased and is left per day.

    This works on tables of its own, so the answers of the other jobs stay
    complete. ``Warehouse.forget_readers`` does the same to any warehouse.
    """
    t = run_date(spark, data_dir, as_of)
    wh = warehouse(spark, data_dir, "readers-forgotten")
    wh.take_delivery(t)
    wh.forget_readers(dates.add_months(t, -months))
    return wh.erasure_report()


# -- business questions over the content mart ---------------------------------------

def audience_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last week's views, users and sessions per section and page type, all platforms."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("vertical_name", "page_type"), dates.last_week(t))


def audience_by_author(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """This month's article views, users and sessions per byline with the author's roster section."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("item_author_provider", "author_main_section"), dates.this_month(t),
                            page_types=[classify.ITEM])


def audience_by_editor(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's article views, users and sessions per creating editor."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("editor_full_name", "editor_main_section"), dates.last_month(t),
                            page_types=[classify.ITEM])


def audience_by_platform(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's article views, users and sessions per platform."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("platform",), dates.yesterday(t), page_types=[classify.ITEM])


def audience_by_page_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Views, users and sessions per page type over the last seven complete days."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("page_type",), dates.last_n_days(t, 7))


def audience_daily_series(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily site totals of views, users and sessions over the last complete days (a trend line's table)."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("event_date",), dates.last_n_days(t, days), order_by="keys")


def audience_monthly_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly views, users and sessions per platform over the whole mart history."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.monthly_audience(mart, t, ("platform",))


def both_apps_audience(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's audience of both apps together per page type; a person who uses both counts once."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("page_type",), dates.last_month(t), platforms="apps")


def news_audience_by_subsection(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last week's audience of the news section per sub-section and page type, without the featured byline's section."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("CategoryName", "page_type"), dates.last_week(t), sections=["news"])


def sponsored_content_audience(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's views, users and sessions per sponsored item and campaign tag."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("item_id", "item_title", "tohash"), dates.last_month(t),
                            page_types=[classify.SPONSORED])


def newsflash_audience(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """This week's newsflash views, users and sessions per section and platform."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("vertical_name", "platform"), dates.this_week(t),
                            page_types=[classify.NEWSFLASH])


def front_pages_audience(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's home page and section front audience per platform, page type and section."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("platform", "page_type", "vertical_name"), dates.yesterday(t),
                            page_types=list(metrics.FRONT_PAGES))


def audience_named_month(spark: SparkSession, data_dir: str, as_of=None, year: int | None = None,
                         month: int | None = None) -> DataFrame:
    """A named calendar month; by default the month half a year before the run date's month."""
    mart, t = _content_mart(spark, data_dir, as_of)
    if year is None or month is None:
        m = dates.add_months(dates.month_start(t), -6)
        year, month = m.year, m.month
    return metrics.audience(mart, ("vertical_name", "page_type"), dates.named_month(year, month))


def audience_explicit_range(spark: SparkSession, data_dir: str, as_of=None, first=None, last=None) -> DataFrame:
    """An explicit range, both ends included; by default days 15 to 21 of the previous month."""
    mart, t = _content_mart(spark, data_dir, as_of)
    if first is None or last is None:
        prev = dates.last_month(t).start
        first, last = prev.replace(day=15), prev.replace(day=21)
    return metrics.audience(mart, ("platform", "page_type"), dates.date_range(first, last))


def section_daily_series(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily views, unique users and sessions per section over the last complete days."""
    mart, t = _section_views(spark, data_dir, as_of)
    return metrics.audience(mart, ("event_date", "vertical_name"), dates.last_n_days(t, days), order_by="keys")


def platform_share_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last week's article views per section and platform with each platform's share of the section."""
    mart, t = _section_views(spark, data_dir, as_of)
    return metrics.platform_share(mart, dates.last_week(t))


def new_articles_first_day_views(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Views and unique users of each article published in the last complete days, on its first day."""
    mart, t = _section_views(spark, data_dir, as_of)
    return metrics.first_day_views(mart, dates.last_n_days(t, days))


def traffic_by_source_medium(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Web views, users and sessions per acquisition source, medium and page type over the last seven days."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("traffic_source", "traffic_medium", "page_type"), dates.last_n_days(t, 7),
                            platforms=[PLATFORM_WEB])


def traffic_by_host(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's web views, users and sessions per host name and page type."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("hostname", "page_type"), dates.last_month(t), platforms=[PLATFORM_WEB])


def traffic_by_device(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's article views, users and sessions per platform, device category and operating system."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.audience(mart, ("platform", "device_category", "device_os"), dates.last_month(t),
                            page_types=[classify.ITEM])


def compare_weeks_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Article views per section this week and last week side by side, with the change."""
    mart, t = _content_mart(spark, data_dir, as_of)
    both = metrics.compare_periods(mart, "vertical_name", dates.this_week(t), dates.last_week(t),
                                   page_types=[classify.ITEM], labels=("this_week", "last_week"))
    return (both.withColumn("change", F.col("views_this_week") - F.col("views_last_week"))
            .orderBy(F.col("views_this_week").desc_nulls_last(), F.col("vertical_name").asc_nulls_first()))


def compare_months_by_platform(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Views and users per platform for this month so far and last month side by side."""
    mart, t = _content_mart(spark, data_dir, as_of)
    both = metrics.compare_periods(mart, "platform", dates.this_month(t), dates.last_month(t), with_users=True,
                                   labels=("this_month", "last_month"))
    return (both.select("platform", "views_this_month", "views_last_month", "users_this_month", "users_last_month")
            .orderBy(F.col("views_this_month").desc_nulls_last(), "platform"))


def author_goal_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per author: articles published yesterday against the daily goal typed in the roster."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.goal_gap(mart, t, ["item_author_provider", "author_main_section", "author_daily_goal"],
                            "author_daily_goal", dates.yesterday(t))


def author_goal_gap_scaled(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per author: articles published this month against the daily goal times the days of the month so far."""
    mart, t = _content_mart(spark, data_dir, as_of)
    period = dates.this_month(t)
    return metrics.goal_gap(mart, t, ["item_author_provider", "author_main_section", "author_daily_goal"],
                            "author_daily_goal", period, scale_days=period.days)


def editor_goal_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per editor: articles created and published yesterday against the editor's daily goal."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.goal_gap(mart, t, ["editor_full_name", "editor_main_section", "editor_daily_goal"],
                            "editor_daily_goal", dates.yesterday(t))


def editor_output_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Articles each editor created last month per section, flagged when outside the roster section."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.editor_output_by_section(mart, t, dates.last_month(t))


def author_output_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Articles each byline published last month per section, flagged when outside the author's roster section."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.output_by_section(mart, t, dates.last_month(t), "item_author_provider", "author_main_section")


def top_articles_yesterday(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The most-viewed articles of yesterday across all platforms, with unique users."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.top_articles(mart, dates.yesterday(t), k)


def top_articles_per_section(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The most-viewed articles of each section over the last seven complete days."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.top_articles_per_section(mart, dates.last_n_days(t, 7), k)


def author_daily_average(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Average daily article views per byline over the days on which it had views."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.daily_average(mart, dates.last_n_days(t, days), "item_author_provider")


def articles_published_by_section(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct articles published last month per section, by publication date."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.articles_published(mart, t, ["vertical_name"], dates.last_month(t))


def articles_published_by_author(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Distinct articles each byline published this month, by publication date."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.articles_published(mart, t, ["item_author_provider"], dates.this_month(t))


def articles_published_monthly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly series of distinct articles published per platform, by publication month."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.articles_published_monthly(mart, t)


def staff_daily_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each author's morning figures in one row (yesterday, month to date, average, published, top article)."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.staff_daily_report(mart, t, "item_author_provider")


def editor_daily_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each editor's morning figures in one row, as ``staff_daily_report``."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return metrics.staff_daily_report(mart, t, "editor_full_name")


def export_result_csv(spark: SparkSession, data_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Export last week's audience by section as CSV and return the rows read back."""
    answer = audience_by_section(spark, data_dir, as_of)
    wh = warehouse(spark, data_dir)
    path = folder or f"{wh.store.root}/exports/audience_by_section"
    export.export_csv(answer, path)
    schema = answer.schema
    return export.read_csv_export(spark, path, schema)


DEFAULT_MART_SQL = """
SELECT c.event_date, c.total_views, v.total_video_plays
FROM (SELECT event_date, SUM(total_views) AS total_views FROM content_mart GROUP BY event_date) c
LEFT JOIN (SELECT event_date, SUM(total_video_plays) AS total_video_plays FROM video_mart GROUP BY event_date) v
  ON c.event_date = v.event_date
ORDER BY c.event_date
"""


def ad_hoc_mart_sql(spark: SparkSession, data_dir: str, as_of=None, statement: str = DEFAULT_MART_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the content and video marts (default: daily views next to plays)."""
    content, t = _content_mart(spark, data_dir, as_of)
    video, _ = _video_mart(spark, data_dir, t)
    return export.query_marts(spark, statement, content, video, args)


def content_video_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per item and day of the last week, page views next to video plays without multiplying either."""
    content, t = _content_mart(spark, data_dir, as_of)
    video, _ = _video_mart(spark, data_dir, t)
    return metrics.content_with_video(content, video, dates.last_n_days(t, 7)).orderBy("event_date", "item_id")


def video_plays_per_article_view(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per item and day of the last complete week: views, plays, and plays per hundred views."""
    content, t = _section_views(spark, data_dir, as_of)
    video, _ = _video_mart(spark, data_dir, t)
    return metrics.plays_per_views(metrics.content_with_video(content, video, dates.last_n_days(t, 7)))


# -- business questions over the video mart ------------------------------------------

def video_by_provider(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Video plays, ads and unique viewers per video provider over the last seven complete days."""
    mart, t = _video_mart(spark, data_dir, as_of)
    return metrics.video_performance(mart, ("video_provider_id",), dates.last_n_days(t, 7))


def video_by_ads_provider(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last month's video plays, ads and unique viewers per ad network."""
    mart, t = _video_mart(spark, data_dir, as_of)
    return metrics.video_performance(mart, ("ads_provider",), dates.last_month(t))


def video_by_play_mode(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """This month's video plays, ads and unique viewers split by manual or automatic play."""
    mart, t = _video_mart(spark, data_dir, as_of)
    return metrics.video_performance(mart, ("user_play",), dates.this_month(t))


def video_by_completion(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Video plays, ads and unique viewers by whether the play was watched to the end."""
    mart, t = _video_mart(spark, data_dir, as_of)
    return metrics.video_performance(mart, ("is_complete",), dates.last_n_days(t, 30))


def top_videos(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The most-played video items over the last seven complete days, with ads and unique viewers."""
    mart, t = _video_mart(spark, data_dir, as_of)
    return metrics.top_videos(mart, dates.last_n_days(t, 7), k)


# -- streams -----------------------------------------------------------------------

def _stream_source(spark, data_dir, max_files_per_trigger=None) -> tuple[DataFrame, TableStore]:
    """The event stream of ``data_dir`` and the store that keeps its results and progress."""
    # A stream remembers files by path: a folder's new files continue it, while a
    # single file that was replaced holds other events and starts a new one.
    events_path = input_paths(data_dir)[0]
    purpose = "streams" if is_folder(spark, events_path) else f"streams-{files_state(spark, events_path)}"
    events = live.read_event_stream(spark, f"{data_dir.rstrip('/')}/raw_events*.parquet", max_files_per_trigger)
    return events, warehouse(spark, data_dir, purpose).store


def _stream(spark, data_dir, name, counts_fn, schema, keys) -> DataFrame:
    events, store = _stream_source(spark, data_dir)
    return live.run_to_table(counts_fn(events), store, name, schema, keys, checkpoint=f"{store.root}/_checkpoints/{name}")


def stream_content_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per date, platform, page type and item, kept while event files arrive."""
    return _stream(spark, data_dir, "content_views", live.view_counts, live.VIEW_COUNTS,
                   ["event_date", "platform", "page_type", "item_id"])


def stream_video_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running video play and ad counts per date and item, kept while event files arrive."""
    return _stream(spark, data_dir, "video_plays", live.play_counts, live.PLAY_COUNTS, ["event_date", "item_id"])


def stream_unique_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views and distinct-user estimates per date and platform, with sketches as stream state."""
    return _stream(spark, data_dir, "daily_users", live.daily_users, live.DAILY_USERS, ["event_date", "platform"])


def stream_finished_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading session that is over, delivered once while event files arrive in the order of their dates.

    Views whose date does not fit their session are kept apart, in ``stray_views`` beside the sessions.
    """
    events, store = _stream_source(spark, data_dir)
    for name, rows in (("stray_views", sessions.stray_views(events)), ("finished_sessions", sessions.finished_sessions(events))):
        sessions.deliver(rows, store.path(name), f"{store.root}/_checkpoints/{name}")
    return spark.read.schema(sessions.FINISHED_SESSIONS).parquet(store.path("finished_sessions"))


# -- readers, sessions and input checks --------------------------------------------

def _complete_days_views(spark: SparkSession, data_dir: str, t: dt.date) -> DataFrame:
    """All counted content views of the export before the run date."""
    events = _events(spark, data_dir)
    if "event_day" not in events.columns:
        events = events.withColumn("event_day", event_day())
    return content_views(events.where((F.col("event_date") < dates.shard_suffix(t)) & (F.col("event_day") < F.lit(t))))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newsroom system's article catalog, one row per article."""
    return spark.read.schema(schemas.ARTICLES).parquet(f"{data_dir.rstrip('/')}/articles.parquet")


def article_life_span(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How long each article of the catalog keeps being read after its publication."""
    views = _complete_days_views(spark, data_dir, run_date(spark, data_dir, as_of))
    return readership.article_life_span(views, _articles(spark, data_dir))


def _dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of the export with a valid event date."""
    events = _events(spark, data_dir)
    return (events if "event_day" in events.columns else events.withColumn("event_day", event_day())).where("event_day IS NOT NULL")


def also_read_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every article, the articles that most share its readers, on all platforms and days."""
    return affinity.related_articles(affinity.article_readers(content_views(_dated_events(spark, data_dir))), k)


def session_landing_pages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Where web sessions begin, how many end after one view, and how long they are."""
    return readership.session_landing_pages(_complete_days_views(spark, data_dir, run_date(spark, data_dir, as_of)))


def reader_retention_by_week(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Weekly reader cohorts per platform and the share that reads again in each later week."""
    return readership.reader_retention(_complete_days_views(spark, data_dir, run_date(spark, data_dir, as_of)))


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event of the export accounted for: counted, or left out and why."""
    return audits.event_reconciliation(read_raw_events(spark, input_paths(data_dir)[0]))


def roster_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mistakes in the hand-uploaded rosters, found by comparing them with the content fact."""
    wh = warehouse(spark, data_dir)
    return audits.roster_audit(_fact(spark, data_dir, "v2", as_of), wh.authors(), wh.editors())


def staff_output_from_catalog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """This month's published articles per author and editor against their goals, unread articles included."""
    t = run_date(spark, data_dir, as_of)
    wh, period = warehouse(spark, data_dir), dates.this_month(t)
    return audits.staff_output(_articles(spark, data_dir), _complete_days_views(spark, data_dir, t), wh.authors(), wh.editors(), period, period.days)


def section_audience_overlap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many readers each pair of sections shared last week and last month, from sketches stored per day."""
    t = run_date(spark, data_dir, as_of)
    stored = inputs(spark, data_dir).daily_table("section_readers", summaries.SECTION_READERS, summaries.section_readers, t - dt.timedelta(days=1))
    return summaries.section_overlap(stored, {"last_week": dates.last_week(t), "last_month": dates.last_month(t)})


def session_length_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Typical and long reading times of web sessions per week and month, from sketches stored per landing date."""
    t = run_date(spark, data_dir, as_of)
    stored = inputs(spark, data_dir).whole_table("session_lengths", summaries.SESSION_LENGTHS, summaries.session_lengths, t - dt.timedelta(days=1))
    return summaries.length_quantiles(stored)


def video_play_source_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: the pages that its viewers opened last before they played it."""
    events = _dated_events(spark, data_dir)
    return journeys.video_sources(video_plays(events), content_views(events))


def item_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline an article has carried, when it was valid, and the views it got on all platforms."""
    return journeys.title_history(content_views(_dated_events(spark, data_dir)))


def reading_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two or three sections readers visit one after another on a day."""
    return journeys.reading_paths(content_views(_dated_events(spark, data_dir)))


def unusual_section_days(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every section's views per complete day against the same weekday of the eight weeks before."""
    mart, t = _content_mart(spark, data_dir, as_of)
    return peaks.unusual_days(mart, t - dt.timedelta(days=1))
