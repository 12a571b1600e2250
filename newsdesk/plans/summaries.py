"""Answers for any period from small summaries stored per day.

A section's readers of a day are kept as a theta sketch, which, unlike the
sketches of the facts, can be intersected. The reading times of the sessions that
began on a day are kept as a KLL sketch, which answers quantiles. Both kinds can
be merged, so a week or a month is answered without reading events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.dates import Period
from newsdesk.operators.classify import ITEM, event_page_type
from newsdesk.plans.readership import web_sessions, with_reader
from newsdesk.sources import schemas

#: 2**15 kept hashes: about 0.6% standard error of the readers of either section.
READERS_LG_K = 15
#: Quantiles are off by about 0.4% of the sessions.
LENGTHS_K = 800

SECTION_READERS = schemas.columns("event_date DATE, section STRING, readers BINARY")
SESSION_LENGTHS = schemas.columns("event_date DATE, landing_page_type STRING, sessions BIGINT, lengths BINARY")


def section_readers(views: DataFrame) -> DataFrame:
    """One sketch of the article readers of each section and day; ``SECTION_READERS``."""
    # The page type is not a filter: a filter would look its parameters up again for every rule.
    reader = F.when(event_page_type() == ITEM, F.col("user_pseudo_id"))
    known = with_reader(views).where("vertical_name != ''").groupBy("event_date", F.col("vertical_name").alias("section"))
    return (known.agg(F.theta_sketch_agg(reader, F.lit(READERS_LG_K)).alias("readers"), F.count(reader).alias("_views"))
            .where("_views > 0").drop("_views"))


def section_overlap(summaries: DataFrame, periods: dict[str, Period]) -> DataFrame:
    """Readers of each pair of sections, and of both, in each named period."""
    named = F.array_compact(F.array(*[F.when(period.contains("event_date"), name) for name, period in periods.items()]))
    merged = (summaries.withColumn("period", F.explode(named)).groupBy("period", "section")
              .agg(F.theta_union_agg("readers", F.lit(READERS_LG_K)).alias("readers")))
    a, b = (merged.select("period", F.col("section").alias(f"section_{x}"), F.col("readers").alias(x)) for x in "ab")
    return (a.join(b, "period").where("section_a < section_b")
            .select("period", "section_a", "section_b", F.theta_sketch_estimate("a").alias("readers_a"), F.theta_sketch_estimate("b").alias("readers_b"),
                    F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("readers_both")))


def session_lengths(views: DataFrame) -> DataFrame:
    """The reading times of the web sessions of each landing date and page type; ``SESSION_LENGTHS``."""
    timed = web_sessions(views).where("msec IS NOT NULL")
    return timed.groupBy(F.col("landing_date").alias("event_date"), "landing_page_type").agg(
        F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("msec", F.lit(LENGTHS_K)).alias("lengths"))


def length_quantiles(summaries: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Median and 90th percentile of session lengths per week and month of the landing date, and page type."""
    starts = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), F.trunc("event_date", grain).alias("period_start")) for grain in grains]))
    merged = (summaries.withColumn("_start", starts).groupBy("_start.grain", "_start.period_start", "landing_page_type")
              .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths", F.lit(LENGTHS_K)).alias("lengths")))

    def quantile(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))

    return merged.select("grain", "period_start", "landing_page_type", "sessions", quantile(0.5).alias("median_msec"), quantile(0.9).alias("p90_msec"))
