"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from newsdesk import jobs
from newsdesk.operators.sql import reference_sql


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("raw_events", "authors", "editors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con.execute(sql).fetchdf()


def plain(v):
    """A DuckDB/pandas value as the Python value Spark returns."""
    if v is None or (not isinstance(v, (str, bytes, list, dict)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def as_rows(df: pd.DataFrame, cols) -> list:
    return sorted((tuple(plain(v) for v in rec) for rec in df[cols].itertuples(index=False)), key=repr)


def spark_rows(df, cols) -> list:
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


CASES = [
    ("web_page_views_extract", "web_page_views",
     ["event_date", "event_timestamp", "user_pseudo_id", "hostname", "ga_session_id", "item_id", "item_title",
      "vertical_name", "created_by_username", "item_author", "content_provider", "CategoryName", "tohash",
      "item_publication_date", "page_location", "device_category", "device_os", "traffic_source", "traffic_medium"]),
    ("item_dictionary", "item_dictionary",
     ["item_id", "item_title", "item_author", "content_provider", "CategoryName", "created_by_username", "tohash",
      "vertical_name", "item_publication_date"]),
    ("exact_unique_users", "exact_unique_users",
     ["event_date", "platform", "total_views", "unique_users", "unique_sessions"]),
    ("video_dictionary", "video_dictionary", ["item_id", "item_title", "item_author_provider"]),
]


@pytest.mark.parametrize("query,sql_name,cols", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference(spark, data_root, query, sql_name, cols, scale):
    data_dir = os.path.join(data_root, scale)
    ours = spark_rows(getattr(jobs, query)(spark, data_dir), cols)
    theirs = as_rows(duck(data_dir, reference_sql(sql_name)), cols)
    assert len(ours) == len(theirs)
    assert ours == theirs


def test_stream_video_plays_matches_reference(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cols = ["event_date", "item_id", "plays", "ads"]
    ours = spark_rows(jobs.stream_video_plays(spark, data_dir), cols)
    theirs = as_rows(duck(data_dir, reference_sql("video_plays_per_item")), cols)
    assert ours == theirs
