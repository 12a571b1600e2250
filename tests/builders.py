"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from newsdesk.sources import schemas


def param(key, value):
    if isinstance(value, tuple):
        return (key, (value[1], value[0]))
    if isinstance(value, int):
        return (key, (None, value))
    return (key, (value, None))


def event(day="20261231", ts=1, name="page_view", prop="main", user="u1", params=None, host="www.example.com",
          category="mobile", os_name="Android", source="google", medium="organic"):
    plist = [param(k, v) for k, v in (params or {}).items()]
    web = None if host is None else (host,)
    return (prop, day, ts, name, user, plist, (category, os_name, web if web else None), (source, medium))


def app_event(day="20261231", ts=1, prop="main", user="a1", params=None, category="mobile", os_name="iOS"):
    return (prop, day, ts, "screen_view", user, [param(k, v) for k, v in (params or {}).items()],
            (category, os_name, None), (None, None))


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def fact_df(spark, schema, rows, users_col="users"):
    """Fact-shaped rows: each row gives its dimension values, views and a list of user ids.

    The user lists become sketches, so tests can check how marts sum views
    and union sketches.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    measures = {"users_sketch", "sessions_sketch"}
    fields = [f for f in schema.fields if f.name not in measures]
    full = T.StructType(fields + [T.StructField(users_col, T.ArrayType(T.StringType()))])
    data = [tuple(r.get(f.name) for f in full.fields) for r in rows]
    df = spark.createDataFrame(data, full).withColumn("_rid", F.monotonically_increasing_id())
    keys = [f.name for f in fields] + ["_rid"]
    sk = (df.withColumn("_u", F.explode_outer(users_col)).groupBy(*keys)
          .agg(F.hll_sketch_agg("_u", 15).alias("users_sketch")))
    sk = sk.withColumn("sessions_sketch", F.col("users_sketch"))
    return sk.select(*[f.name for f in schema.fields if f.name in sk.columns])
