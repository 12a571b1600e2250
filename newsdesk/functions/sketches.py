"""Mergeable distinct-count sketches (HyperLogLog, 2**15 registers).

Users and sessions are stored as sketches so that any roll-up can union them
and estimate distinct counts without rereading events. Estimates are never
added across rows; sketches are unioned and estimated once per answer row.
Every sketch uses the same precision, because sketches of different sizes
cannot be unioned without silently losing precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT

LG_K = DEFAULT.sketch_lg_k


def session_key(user: Column | str = "user_pseudo_id", session: Column | str = "ga_session_id") -> Column:
    """User id immediately followed by the session id's digits; NULL if either is NULL."""
    u = F.col(user) if isinstance(user, str) else user
    s = F.col(session) if isinstance(session, str) else session
    return F.concat(u, s.cast("string"))


def user_sketch(user: Column | str = "user_pseudo_id", lg_k: int = LG_K) -> Column:
    """Sketch of distinct non-NULL, non-empty user ids."""
    return F.hll_sketch_agg(user, lg_k)


def session_sketch(user: Column | str = "user_pseudo_id", session: Column | str = "ga_session_id",
                   lg_k: int = LG_K) -> Column:
    return F.hll_sketch_agg(session_key(user, session), lg_k)


def merge(sketch: Column | str) -> Column:
    """Union of sketches, itself a storable sketch."""
    return F.hll_union_agg(sketch)


def estimate(sketch: Column | str) -> Column:
    """Distinct-count estimate of the union of a group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def within_bound(estimated: Column, exact: Column) -> Column:
    """True when an estimate lies within max(3% of exact, 1) of the exact count."""
    return F.abs(estimated - exact) <= F.greatest(exact * F.lit(0.03), F.lit(1.0))
