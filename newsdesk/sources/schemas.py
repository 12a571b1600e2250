"""Explicit schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
])
EVENT_PARAMS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
]))
DEVICE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("web_info", T.StructType([T.StructField("hostname", T.StringType())])),
])
TRAFFIC_SOURCE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("property", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_params", EVENT_PARAMS),
    T.StructField("device", DEVICE),
    T.StructField("traffic_source", TRAFFIC_SOURCE),
])

AUTHORS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("Main_Section", T.StringType()),
    T.StructField("goal", T.StringType()),
])
EDITORS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("Main_Section", T.StringType()),
    T.StructField("Destination", T.StringType()),
])


_TYPES = {"STRING": T.StringType(), "DATE": T.DateType(), "BIGINT": T.LongType(),
          "BINARY": T.BinaryType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(),
          "INT": T.IntegerType(), "TIMESTAMP": T.TimestampType()}


def columns(spec: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` text (simple column types only)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()]))
    return T.StructType(fields)


ARTICLES = columns(
    "item_id BIGINT, item_type STRING, item_title STRING, vertical_name STRING, item_author STRING, "
    "content_provider STRING, createdByUsername STRING, tohash STRING, publication_timestamp BIGINT"
)
CONTENT_DAILY = columns(
    "platform STRING, page_type STRING, event_date DATE, item_id STRING, vertical_name STRING, "
    "item_title STRING, item_author_provider STRING, CategoryName STRING, created_by_username STRING, "
    "tohash STRING, item_publication_date DATE, device_category STRING, device_os STRING, "
    "hostname STRING, traffic_source STRING, traffic_medium STRING, total_views BIGINT, "
    "users_sketch BINARY, sessions_sketch BINARY"
)
CONTENT_DAILY_V1 = columns(
    "platform STRING, page_type STRING, event_date DATE, item_id STRING, vertical_name STRING, "
    "item_title STRING, item_author_provider STRING, CategoryName STRING, created_by_username STRING, "
    "tohash STRING, item_publication_date DATE, total_views BIGINT, users_sketch BINARY, "
    "sessions_sketch BINARY"
)
VIDEO_DAILY = columns(
    "event_date DATE, item_id STRING, item_title STRING, item_author_provider STRING, vertical_name STRING, "
    "CategoryName STRING, tohash STRING, hostname STRING, device_category STRING, UserPlay STRING, "
    "TotalAds BIGINT, VideoProviderID STRING, AdsProvider STRING, is_complete STRING, total_video_plays BIGINT, "
    "users_sketch BINARY"
)
CONTENT_MART = columns(
    "platform STRING, page_type STRING, event_date DATE, item_id STRING, item_title STRING, "
    "item_author_provider STRING, created_by_username STRING, CategoryName STRING, vertical_name STRING, "
    "tohash STRING, item_publication_date DATE, device_category STRING, device_os STRING, "
    "hostname STRING, traffic_source STRING, traffic_medium STRING, total_views BIGINT, "
    "users_sketch BINARY, sessions_sketch BINARY, author_main_section STRING, author_daily_goal STRING, "
    "editor_full_name STRING, editor_main_section STRING, editor_daily_goal STRING"
)
VIDEO_MART = columns(
    "item_id STRING, item_title STRING, item_author_provider STRING, vertical_name STRING, "
    "CategoryName STRING, tohash STRING, event_date DATE, hostname STRING, device_category STRING, "
    "user_play STRING, video_provider_id STRING, ads_provider STRING, is_complete STRING, "
    "total_ads BIGINT, total_video_plays BIGINT, users_sketch BINARY"
)
LANDED_EVENTS = T.StructType(
    RAW_EVENTS.fields[:2] + [T.StructField("event_day", T.DateType())] + RAW_EVENTS.fields[2:])
