"""Checks of the inputs: where every raw event went, and what is wrong with the rosters; output by catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions.dates import Period, reporting_date
from newsdesk.functions.text import integer_goal, strip
from newsdesk.operators.extract import allowed_url, production_host
from newsdesk.sources.raw_events import event_day


def event_outcome(cfg: SiteConfig = DEFAULT) -> Column:
    """What the facts make of a raw event: a kind of view or play, or the reason to leave it out."""
    on_main, name = F.col("property") == cfg.main_property, F.col("event_name")
    page, play, screen = on_main & (name == "page_view"), on_main & (name == "Video"), name == "screen_view"
    return (F.when(event_day().isNull(), "invalid_date")
            .when((page | play) & ~production_host(cfg), "rejected_host")
            .when(page & ~allowed_url(cfg.excluded_url_pattern), "rejected_url")
            .when(page, "web_view").when(play, "video_play").when(screen & on_main, "main_app_view")
            .when(screen & (F.col("property") == cfg.sport_property), "sport_app_view")
            .otherwise("other_event"))


def event_reconciliation(events: DataFrame) -> DataFrame:
    """Raw events per property, date as stored and outcome, with those that lack a user or repeat another row.

    Rows are compared by a digest of all their values, so whole events are not shuffled.
    """
    keys = ["property", "event_date", "outcome"]
    digest = F.unhex(F.md5(F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})))
    no_user = F.coalesce(F.col("user_pseudo_id"), F.lit("")) == ""
    distinct = (events.select("property", "event_date", event_outcome().alias("outcome"), digest.alias("digest"), no_user.alias("no_user"))
                .groupBy(*keys, "digest", "no_user").agg(F.count("*").alias("rows")))
    return distinct.groupBy(*keys).agg(
        F.sum("rows").alias("events"), F.sum(F.when(F.col("no_user"), F.col("rows")).otherwise(0)).alias("events_without_user"),
        F.sum(F.col("rows") - 1).alias("repeated_events"))


def _roster_problems(role: str, roster: DataFrame, goal: str, fact: DataFrame, person: str) -> DataFrame:
    listed = (roster.groupBy(F.coalesce(strip("username"), F.lit("")).alias("username"))
              .agg(F.count("*").alias("roster_rows"), F.bool_or(integer_goal(goal).isNull()).alias("no_goal")))
    seen = fact.where(F.col(person).isNotNull()).groupBy(strip(person).alias("username")).agg(F.sum("total_views").alias("total_views"))
    named, rows = F.col("username") != "", F.coalesce("roster_rows", F.lit(0))
    problems = F.array(F.when(~named & (rows > 0), "blank_username"), F.when(named & (rows > 1), "repeated_username"),
                       F.when(named & F.col("no_goal"), "no_usable_goal"), F.when(named & (rows == 0), "missing_from_roster"))
    return (listed.join(seen, "username", "full")
            .select(F.lit(role).alias("role"), "username", F.explode(F.array_compact(problems)).alias("problem"),
                    rows.alias("roster_rows"), F.coalesce("total_views", F.lit(0)).alias("total_views")))


def roster_audit(fact: DataFrame, authors: DataFrame, editors: DataFrame) -> DataFrame:
    """Blank and repeated roster names, goals that are no integer, and people of the content fact without a roster row."""
    return (_roster_problems("author", authors, "goal", fact, "item_author_provider")
            .unionByName(_roster_problems("editor", editors, "Destination", fact, "created_by_username")))


def staff_output(articles: DataFrame, views: DataFrame, authors: DataFrame, editors: DataFrame, period: Period, days: int) -> DataFrame:
    """Articles of the catalog published in ``period`` per author and editor, unread ones included, against ``days`` daily goals."""
    read = views.select(strip("item_id").alias("item")).where("item IS NOT NULL").distinct().withColumn("is_read", F.lit(True))
    published = (articles.where("item_type = 'article' AND coalesce(tohash, '') = ''")
                 .withColumn("published", reporting_date("publication_timestamp")).where(period.contains("published"))
                 .withColumn("item", F.col("item_id").cast("string")).join(read, "item", "left"))
    people = F.array(F.struct(F.lit("author").alias("role"), strip(F.coalesce("item_author", "content_provider")).alias("person")),
                     F.struct(F.lit("editor").alias("role"), strip("createdByUsername").alias("person")))
    output = (published.select("is_read", F.inline(people)).where("person != ''").groupBy("role", "person")
              .agg(F.count("*").alias("articles_published"), F.count_if(F.col("is_read").isNull()).alias("unread_articles")))

    def goals(role: str, roster: DataFrame, goal: str) -> DataFrame:
        return roster.select(F.lit(role).alias("role"), strip("username").alias("person"),
                             F.col("Main_Section").alias("main_section"), F.col(goal).alias("goal")).where("person != ''").distinct()

    roster = goals("author", authors, "goal").unionByName(goals("editor", editors, "Destination"))
    count = F.coalesce("articles_published", F.lit(0))
    target = integer_goal("goal") * days
    return roster.join(output, ["role", "person"], "full").select(
        "role", "person", "main_section", "goal", count.alias("articles_published"),
        F.coalesce("unread_articles", F.lit(0)).alias("unread_articles"), target.alias("period_goal"), (count - target).alias("goal_gap"))
